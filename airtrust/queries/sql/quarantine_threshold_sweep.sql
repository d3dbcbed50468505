-- The same two shares for regional alerts, at each tolerated share of unhealthy stations.
-- uses: labelled_alerts
WITH trials AS (
    SELECT percent::INT AS tolerated_percent, genuine, 100 * incidents > percent * contributors AS held
    FROM generate_series(0, 100, 5) AS steps(percent) LEFT JOIN labelled_alerts ON scope = 'region'
)
SELECT tolerated_percent, count(*) FILTER (held) AS held_alerts, count(*) FILTER (held AND NOT genuine) AS false_held,
       count(*) FILTER (genuine AND NOT held) AS genuine_passed,
       false_held / nullif(count(*) FILTER (NOT genuine), 0) AS reduction,
       genuine_passed / nullif(count(*) FILTER (genuine), 0) AS retention
FROM trials GROUP BY tolerated_percent
