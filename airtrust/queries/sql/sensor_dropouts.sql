-- Each sensor's stretches of silent days.
-- uses: sensor_completeness
WITH silent AS (
    SELECT *, local_date - row_number() OVER (PARTITION BY location_id, parameter, sensor_id ORDER BY local_date)::INT
                  AS stretch
    FROM sensor_completeness WHERE readings_received = 0
), stretches AS (
    SELECT location_id, parameter, sensor_id, min(local_date) AS start_date, max(local_date) AS end_date,
           count(*) AS day_count
    FROM silent GROUP BY location_id, parameter, sensor_id, stretch
)
SELECT *,
       CASE WHEN EXISTS (SELECT 1 FROM measurements AS m
                         WHERE m.location_id = s.location_id AND m.parameter = s.parameter
                           AND m.sensor_id = s.sensor_id AND m.local_date = end_date + 1) THEN 'resumed'
            WHEN end_date = (SELECT max(local_date) FROM measurements) THEN 'ongoing'
            ELSE 'replaced' END AS outcome
FROM stretches AS s
