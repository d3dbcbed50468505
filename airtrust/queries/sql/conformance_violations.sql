-- Unconvertible units, unreadable fields and unit switches per station-day of raw files.
-- uses: interpreted_rows
WITH days AS (
    SELECT location_id, parameter, local_date, count(*) AS readings,
           count(*) FILTER (parameter IN ('pm25', 'pm10', 'o3', 'no2', 'so2', 'co') AND factor IS NULL)
               AS unconvertible_units,
           count(raw.value) - count(value) AS bad_values,
           count(raw.datetime) - count(datetime_utc) AS bad_times,
           count(raw.sensors_id) - count(sensor_id) AS bad_sensor_ids,
           list(DISTINCT spelling) FILTER (spelling IS NOT NULL) AS spellings
    FROM interpreted_rows GROUP BY ALL
), compared AS (
    SELECT *, lag(spellings IGNORE NULLS) OVER (PARTITION BY location_id, parameter ORDER BY local_date) AS earlier
    FROM days
)
SELECT * EXCLUDE (spellings, earlier),
       coalesce(len(spellings) > 1 OR NOT list_contains(earlier, spellings[1]), false) AS unit_switched,
       unit_switched OR unconvertible_units + bad_values + bad_times + bad_sensor_ids > 0 AS is_violation
FROM compared
