-- Three-hour levels against the same window of the 14 days before.
-- uses: usable_readings
WITH windows AS (
    SELECT location_id, parameter, floor(epoch(datetime_utc) / 10800)::BIGINT AS slot, count(*) AS readings,
           avg(value) AS level
    FROM usable_readings WHERE datetime_utc IS NOT NULL GROUP BY ALL
), baselines AS (
    SELECT location_id, parameter, slot + 8 * days AS slot, count(*) AS n, avg(level) AS mean, stddev_samp(level) AS sd
    FROM (SELECT *, unnest(generate_series(1, 14)) AS days FROM windows) GROUP BY ALL
)
SELECT location_id, parameter, to_timestamp(slot * 10800) AS window_start, readings, level,
       coalesce(n, 0) AS baseline_windows, CASE WHEN n >= 5 AND sd >= 1e-6 THEN (level - mean) / sd END AS z
FROM windows LEFT JOIN baselines USING (location_id, parameter, slot)
