-- Every reading with its location-day's hash and severity, and whether row-level corruption hits it.
WITH drawn AS (
    SELECT *, ('0x' || left(md5(location_id || '|' || local_date), 8))::BIGINT AS h,
           CASE WHEN h % 5 = 0 THEN h // 5 % 5 / 4 END AS severity
    FROM measurements
)
SELECT location_id, sensor_id, parameter, local_date, datetime_utc, value, unit, severity, h,
       datetime_utc IS NOT NULL AND dense_rank() OVER (series ORDER BY datetime_utc NULLS LAST)
           <= ceil(coalesce(severity, 0) * count(DISTINCT datetime_utc) OVER series) AS hit
FROM drawn WINDOW series AS (PARTITION BY location_id, local_date, parameter, sensor_id)
