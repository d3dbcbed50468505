-- The strict setting and the one that did best on history's regional alerts, in both periods.
-- uses: labelled_alerts
WITH trials AS (
    SELECT period, percent::INT AS tolerated_percent, genuine, 100 * incidents > percent * contributors AS held
    FROM generate_series(0, 100, 5) AS steps(percent)
    CROSS JOIN (VALUES ('history'), ('later')) AS periods(period)
    LEFT JOIN labelled_alerts ON scope = 'region' AND (local_date < DATE '2024-03-01') = (period = 'history')
), swept AS (
    SELECT period, tolerated_percent, count(*) FILTER (NOT genuine) AS false_alerts,
           count(*) FILTER (genuine) AS genuine_alerts, count(*) FILTER (held AND NOT genuine) AS false_held,
           count(*) FILTER (genuine AND NOT held) AS genuine_passed,
           false_held / nullif(false_alerts, 0) AS reduction, genuine_passed / nullif(genuine_alerts, 0) AS retention
    FROM trials GROUP BY period, tolerated_percent
), policies AS (
    SELECT 'strict' AS policy, 0 AS tolerated_percent
    UNION ALL
    SELECT 'chosen', first(tolerated_percent ORDER BY round(reduction + retention, 12) DESC, tolerated_percent)
    FROM swept WHERE period = 'history'
)
SELECT period, policy, swept.* EXCLUDE (period) FROM swept JOIN policies USING (tolerated_percent)
