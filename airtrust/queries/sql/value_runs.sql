-- Every run of one non-null value in a sensor's time order, of any length.
WITH ordered AS (
    SELECT *, row_number() OVER sensor AS place, coalesce(value = lag(value) OVER sensor, false) AS repeats
    FROM measurements WHERE parameter IS NOT NULL AND sensor_id IS NOT NULL AND datetime_utc IS NOT NULL
    WINDOW sensor AS (PARTITION BY location_id, parameter, sensor_id ORDER BY datetime_utc, value NULLS LAST)
), numbered AS (
    SELECT *, count(*) FILTER (NOT repeats) OVER (PARTITION BY location_id, parameter, sensor_id ORDER BY place) AS run
    FROM ordered
)
SELECT location_id, parameter, sensor_id, min(datetime_utc) AS start_time, max(datetime_utc) AS end_time, value,
       count(DISTINCT datetime_utc) AS run_length, list(DISTINCT local_date) AS dates
FROM numbered WHERE value IS NOT NULL
GROUP BY location_id, parameter, sensor_id, run, value
