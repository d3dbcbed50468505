-- Each rule alert beside every health row that stands behind it.
-- uses: rule_alerts, rule_incidents, station_day_metrics
WITH health AS (
    SELECT parameter, local_date, reasons, is_incident, unnest(['station', 'region']) AS scope,
           unnest([location_id, region_id]) AS scope_id,
           (1 - greatest(coalesce(missing_rate, 0), 0)) * (1 - coalesce(null_rate, 0)) AS coverage
    FROM rule_incidents
    JOIN station_day_metrics USING (location_id, parameter, local_date) LEFT JOIN stations USING (location_id)
)
SELECT * FROM rule_alerts JOIN health USING (scope, scope_id, parameter, local_date)
