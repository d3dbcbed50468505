-- Each sensor's last reading and the run that holds it.
-- uses: value_runs
WITH latest AS (
    SELECT location_id, parameter, sensor_id, datetime_utc AS end_time, value
    FROM measurements WHERE parameter IS NOT NULL AND sensor_id IS NOT NULL AND datetime_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, parameter, sensor_id
                               ORDER BY datetime_utc DESC, value DESC NULLS FIRST) = 1
)
SELECT location_id, parameter, sensor_id, end_time AS last_time, value AS latest_value, start_time AS run_start,
       coalesce(r.run_length, 0) AS run_length, coalesce(r.run_length >= 6, false) AS is_stuck
FROM latest LEFT JOIN value_runs AS r USING (location_id, parameter, sensor_id, end_time, value)
