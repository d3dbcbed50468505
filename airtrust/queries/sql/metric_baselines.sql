-- The distribution of each health metric per parameter.
-- uses: station_day_metrics
WITH numbers AS (
    SELECT parameter, COLUMNS(* EXCLUDE (location_id, parameter, local_date))::DOUBLE FROM station_day_metrics
)
SELECT parameter, metric, count(x) AS value_count, count(*) - count(x) AS null_count, avg(x) AS mean_value,
       stddev_samp(x) AS sd, min(x) AS min_value, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.95) AS p95,
       quantile_cont(x, 0.99) AS p99, max(x) AS max_value
FROM numbers UNPIVOT INCLUDE NULLS (x FOR metric IN (COLUMNS(* EXCLUDE (parameter))))
GROUP BY ALL
