-- The held-out readings, moved later by up to a day.
-- uses: marked_readings
WITH skewed AS (
    SELECT m.* EXCLUDE (h, hit) REPLACE (datetime_utc + to_hours((24 * severity)::INT) AS datetime_utc),
           local_date AS source_date, severity > 0 AND m.datetime_utc IS NOT NULL AS corrupted,
           coalesce(timezone, 'UTC') AS zone
    FROM marked_readings AS m LEFT JOIN stations USING (location_id) WHERE severity IS NOT NULL
)
SELECT * EXCLUDE (zone)
         REPLACE (CASE WHEN corrupted THEN timezone(zone, datetime_utc)::DATE ELSE local_date END AS local_date)
FROM skewed
