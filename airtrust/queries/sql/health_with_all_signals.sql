-- Each health row with all its signals, and its two alerts judged with those and by the rules alone.
-- uses: station_day_metrics, degradation_signals, rule_alerts, fuse_alerts
WITH health AS (
    SELECT location_id, region_id, parameter, local_date,
           coalesce(list(signal ORDER BY signal) FILTER (signal IS NOT NULL), []) AS reasons,
           coalesce(list(code ORDER BY code) FILTER (code IS NOT NULL), []) AS codes, count(signal) > 0 AS is_incident,
           any_value((1 - greatest(coalesce(missing_rate, 0), 0)) * (1 - coalesce(null_rate, 0))) AS coverage
    FROM station_day_metrics
    LEFT JOIN degradation_signals USING (location_id, parameter, local_date) LEFT JOIN stations USING (location_id)
    GROUP BY location_id, region_id, parameter, local_date
), alert_contributors AS (
    SELECT * FROM rule_alerts
    JOIN (SELECT *, unnest(['station', 'region']) AS scope, unnest([location_id, region_id]) AS scope_id FROM health)
         USING (scope, scope_id, parameter, local_date)
), alerts AS (
    SELECT fused.*, fused.status <> by_rules.status AS is_newly_held
    FROM (${judged_alerts}) AS fused JOIN fuse_alerts AS by_rules USING (scope, scope_id, parameter, local_date)
)
SELECT location_id, h.parameter, h.local_date, h.reasons, codes, is_incident,
       own.status AS station_status, own.trust_score AS station_trust,
       shared.status AS region_status, shared.trust_score AS region_trust,
       (own.is_newly_held IS TRUE)::INT + (shared.is_newly_held IS TRUE)::INT AS newly_held
FROM health AS h
LEFT JOIN alerts AS own
       ON own.scope = 'station' AND own.scope_id = location_id
      AND own.parameter = h.parameter AND own.local_date = h.local_date
LEFT JOIN alerts AS shared
       ON shared.scope = 'region' AND shared.scope_id = region_id
      AND shared.parameter = h.parameter AND shared.local_date = h.local_date
