-- Health rows and alerts per region and week.
-- uses: rule_incidents, fuse_alerts
WITH facts AS (
    SELECT region_id, local_date, location_id, is_incident FROM rule_incidents LEFT JOIN stations USING (location_id)
    UNION ALL BY NAME
    SELECT region_id, local_date, status FROM fuse_alerts LEFT JOIN stations ON location_id = scope_id
    WHERE scope = 'station'
    UNION ALL BY NAME
    SELECT scope_id AS region_id, local_date, status FROM fuse_alerts WHERE scope = 'region'
)
SELECT region_id, date_trunc('week', local_date)::DATE AS week_start, count(is_incident) AS metric_rows,
       count(*) FILTER (is_incident) AS incident_rows,
       count(DISTINCT location_id) FILTER (is_incident) AS stations_affected,
       count(*) FILTER (status = 'escalated') AS escalated_alerts,
       count(*) FILTER (status = 'quarantined') AS quarantined_alerts
FROM facts WHERE local_date BETWEEN DATE '2024-01-08' AND DATE '2024-03-24'
GROUP BY ALL HAVING count(is_incident) > 0
