-- Span, cadence, repeats and failures per station and parameter.
-- uses: stuck_runs
WITH totals AS (
    SELECT location_id, parameter, min(local_date) AS first_date, max(local_date) AS last_date,
           count(DISTINCT local_date) AS reporting_days, count(DISTINCT sensor_id) AS sensors, count(*) AS readings,
           count(*) - count(value) AS null_values, count(*) FILTER (value < 0) AS negative_values,
           count(*) - count(DISTINCT m) AS repeated_rows
    FROM measurements AS m GROUP BY ALL
), gaps AS (
    SELECT location_id, parameter,
           (micros - lag(micros) OVER (PARTITION BY location_id, parameter, sensor_id ORDER BY micros)) / 1e6 AS gap
    FROM (SELECT DISTINCT location_id, parameter, sensor_id, epoch_us(datetime_utc) AS micros FROM measurements)
)
SELECT *,
       (SELECT median(gap) FROM gaps AS g
        WHERE g.location_id = t.location_id AND g.parameter IS NOT DISTINCT FROM t.parameter) AS median_gap_seconds,
       (SELECT count(*) FROM stuck_runs AS r
        WHERE r.location_id = t.location_id AND r.parameter = t.parameter) AS stuck_run_count
FROM totals AS t
