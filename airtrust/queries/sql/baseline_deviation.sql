-- Each station level against the 14 calendar days before it.
-- uses: station_levels
SELECT location_id, parameter, local_date, level,
       count(*) OVER baseline AS baseline_days, avg(level) OVER baseline AS baseline_mean,
       CASE WHEN baseline_days >= 5 AND stddev_samp(level) OVER baseline >= 1e-6
            THEN (level - baseline_mean) / stddev_samp(level) OVER baseline END AS z,
       (level - lag(level) OVER series) / (local_date - lag(local_date) OVER series) AS rate
FROM station_levels
WINDOW series AS (PARTITION BY location_id, parameter ORDER BY local_date),
       baseline AS (series RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
