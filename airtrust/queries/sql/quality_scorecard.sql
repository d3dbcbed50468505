-- Health totals per station-day, per station and overall.
-- uses: station_day_metrics, rule_incidents
SELECT CASE WHEN location_id IS NULL THEN 'network' WHEN local_date IS NULL THEN 'station' ELSE 'day' END AS grain,
       location_id, local_date, count(*) AS metric_rows, sum(readings_received)::BIGINT AS readings,
       coalesce(sum(readings_expected - readings_received) FILTER (readings_expected > readings_received), 0)
           AS missing_readings,
       sum(negative_count)::BIGINT AS negative_values,
       count(*) FILTER (list_contains(reasons, 'stuck')) AS stuck_rows,
       count(*) FILTER (list_contains(reasons, 'freshness')) AS late_rows,
       count(*) FILTER (is_incident) AS incident_rows, 1 - incident_rows / metric_rows AS healthy_share
FROM station_day_metrics JOIN rule_incidents USING (location_id, parameter, local_date)
GROUP BY ROLLUP (location_id, local_date)
