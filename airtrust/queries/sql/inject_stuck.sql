-- The held-out readings, the hit ones with the first value of their sensor-day.
-- uses: marked_readings
WITH with_first AS (
    SELECT *, first_value(CASE WHEN datetime_utc IS NOT NULL THEN value END IGNORE NULLS)
                  OVER (PARTITION BY location_id, local_date, parameter, sensor_id ORDER BY datetime_utc, value
                        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS frozen,
           hit AND frozen IS NOT NULL AS corrupted
    FROM marked_readings WHERE severity IS NOT NULL
)
SELECT * EXCLUDE (h, hit, frozen) REPLACE (CASE WHEN corrupted THEN frozen ELSE value END AS value) FROM with_first
