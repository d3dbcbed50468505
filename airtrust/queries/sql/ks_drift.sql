-- The Kolmogorov-Smirnov statistic of each week against the week before.
-- uses: usable_readings
WITH samples AS (
    SELECT location_id, parameter, value, old, date_trunc('week', local_date)::DATE + 7 * old AS week_start
    FROM (SELECT *, unnest([0, 1]) AS old FROM usable_readings)
), shares AS (
    SELECT location_id, parameter, week_start,
           sum(old) OVER whole::BIGINT AS n, sum(1 - old) OVER whole::BIGINT AS m,
           abs(sum(old) OVER upto / n - sum(1 - old) OVER upto / m) AS gap
    FROM samples
    WINDOW whole AS (PARTITION BY location_id, parameter, week_start), upto AS (whole ORDER BY value)
)
SELECT location_id, parameter, week_start, n AS baseline_count, m AS current_count, max(gap) AS ks,
       max(gap) > 1.358 * sqrt((n + m) / (n * m)) AS drifted
FROM shares WHERE n > 0 AND m > 0 GROUP BY location_id, parameter, week_start, n, m
