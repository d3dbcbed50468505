-- Each region's daily level, against the 14 calendar days before it.
-- uses: station_levels
WITH regions AS (
    SELECT region_id, parameter, local_date, count(*) AS station_count, avg(s.level) AS level,
           median(s.level) AS median_level, max(s.level) AS max_level
    FROM station_levels AS s JOIN stations USING (location_id) WHERE region_id IS NOT NULL GROUP BY ALL
)
SELECT *,
       CASE WHEN count(*) OVER baseline >= 5 AND stddev_samp(level) OVER baseline >= 1e-6
            THEN (level - avg(level) OVER baseline) / stddev_samp(level) OVER baseline END AS z,
       (level - lag(level) OVER series) / (local_date - lag(local_date) OVER series) AS rate
FROM regions
WINDOW series AS (PARTITION BY region_id, parameter ORDER BY local_date),
       baseline AS (series RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
