-- The health metrics of each station, parameter and calendar day.
-- uses: sensor_completeness, stream_station_day_counters, value_runs, arrival_ledger, schema_history
WITH calendar AS (
    SELECT location_id, parameter, local_date, local_date AS file_date,
           sum(readings_received)::BIGINT AS received, sum(readings_expected) AS expected
    FROM sensor_completeness GROUP BY ALL
), longest AS (
    SELECT location_id, parameter, local_date, max(run_length) AS run_length
    FROM (SELECT *, unnest(dates) AS local_date FROM value_runs) GROUP BY ALL
)
SELECT location_id, parameter, local_date, received AS readings_received, expected AS readings_expected,
       1 - received / expected AS missing_rate, null_count / received AS null_rate,
       coalesce(negative_count, 0) AS negative_count, coalesce(run_length, 0) AS max_stuck_run, value_variance,
       file_lateness_hours, schema_changed
FROM calendar
LEFT JOIN stream_station_day_counters USING (location_id, parameter, local_date)
LEFT JOIN longest USING (location_id, parameter, local_date)
LEFT JOIN arrival_ledger USING (location_id, file_date)
LEFT JOIN schema_history USING (location_id, file_date)
