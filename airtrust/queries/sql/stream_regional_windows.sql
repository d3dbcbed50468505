-- Sliding 24-hour regional windows over distinct readings.
-- uses: usable_readings
WITH once AS (
    SELECT DISTINCT region_id, location_id, sensor_id, parameter, datetime_utc, value
    FROM usable_readings JOIN stations USING (location_id) WHERE datetime_utc IS NOT NULL AND region_id IS NOT NULL
)
SELECT region_id, parameter, to_timestamp((floor(epoch(datetime_utc) / 21600) - back) * 21600) AS window_start,
       count(*) AS readings, avg(value) AS mean_value, max(value) AS peak
FROM (SELECT *, unnest(range(4)) AS back FROM once) GROUP BY ALL
