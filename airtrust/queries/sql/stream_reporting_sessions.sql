-- Each sensor's stretches of readings at most 24 hours apart.
WITH gaps AS (
    SELECT *, epoch_us(datetime_utc) - lag(epoch_us(datetime_utc))
                  OVER (PARTITION BY location_id, parameter, sensor_id ORDER BY datetime_utc) AS gap
    FROM measurements WHERE parameter IS NOT NULL AND sensor_id IS NOT NULL AND datetime_utc IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 86400000000)
                  OVER (PARTITION BY location_id, parameter, sensor_id ORDER BY datetime_utc) AS session_no
    FROM gaps
)
SELECT location_id, parameter, sensor_id, min(datetime_utc) AS start_time, max(datetime_utc) AS end_time,
       count(*) AS readings
FROM numbered GROUP BY location_id, parameter, sensor_id, session_no
