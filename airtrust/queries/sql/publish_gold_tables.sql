-- Rows and flagged rows per gold table and day.
-- uses: rule_incidents, rule_alerts, fuse_alerts
WITH gold AS (
    SELECT 'quality_incidents' AS table_name, local_date, is_incident AS flagged FROM rule_incidents
    UNION ALL SELECT 'scored_alerts', local_date, direction = 'rise' FROM rule_alerts
    UNION ALL SELECT 'fused_alerts', local_date, status = 'quarantined' FROM fuse_alerts
)
SELECT table_name, local_date, count(*) AS row_count, count(*) FILTER (flagged) AS flagged_count FROM gold GROUP BY ALL
