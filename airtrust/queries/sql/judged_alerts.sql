-- Status and trust of each alert. The statement that embeds this one says what alert_contributors is.
WITH judged AS (
    SELECT scope, scope_id, parameter, local_date, z, count(*) AS contributors,
           count(*) FILTER (is_incident) AS incidents, list_sort(list_distinct(flatten(list(reasons)))) AS reasons,
           avg(coverage) AS coverage
    FROM alert_contributors GROUP BY scope, scope_id, parameter, local_date, z
)
SELECT * EXCLUDE (coverage), CASE WHEN incidents > 0 THEN 'quarantined' ELSE 'escalated' END AS status,
       CASE WHEN incidents = 0 THEN 0.5 + 0.5 * coverage
            ELSE 0.5 * (contributors - incidents + list_product(list_transform(reasons, lambda reason:
                     CASE reason WHEN 'freshness' THEN 0.9 WHEN 'stuck' THEN 0.1 WHEN 'validity' THEN 0.2
                                 WHEN 'drift' THEN 0.3 WHEN 'volume' THEN 0.4 ELSE 0.5 END
                 ))) / contributors END AS trust_score
FROM judged
