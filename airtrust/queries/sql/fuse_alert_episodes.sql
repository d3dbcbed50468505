-- Alerts of consecutive days and one direction, judged together.
-- uses: alert_contributors
WITH marked AS (
    SELECT *, local_date - dense_rank()
                  OVER (PARTITION BY scope, scope_id, parameter, direction ORDER BY local_date)::INT AS episode
    FROM alert_contributors
), judged AS (
    SELECT scope, scope_id, parameter, min(local_date) AS start_date, max(local_date) AS end_date, direction,
           arg_max(z, abs(z)) AS peak_z, count(*) AS contributors, count(*) FILTER (is_incident) AS incidents,
           list_sort(list_distinct(flatten(list(reasons)))) AS reasons, avg(coverage) AS coverage
    FROM marked GROUP BY scope, scope_id, parameter, direction, episode
)
SELECT * EXCLUDE (coverage), CASE WHEN incidents > 0 THEN 'quarantined' ELSE 'escalated' END AS status,
       CASE WHEN incidents = 0 THEN 0.5 + 0.5 * coverage
            ELSE 0.5 * (contributors - incidents + list_product(list_transform(reasons, lambda reason:
                     CASE reason WHEN 'freshness' THEN 0.9 WHEN 'stuck' THEN 0.1 WHEN 'validity' THEN 0.2 ELSE 0.5 END
                 ))) / contributors END AS trust_score
FROM judged
