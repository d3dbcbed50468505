-- Station alerts by pollutant, direction and status, with the health behind them.
-- uses: fuse_alerts, rule_alerts, station_day_metrics
SELECT parameter, direction, status, count(*) AS alerts, count(DISTINCT scope_id) AS stations,
       max(level) AS highest_level, avg(missing_rate) AS mean_missing_rate, max(max_stuck_run) AS longest_stuck_run
FROM fuse_alerts
JOIN rule_alerts USING (scope, scope_id, parameter, local_date)
JOIN (SELECT *, location_id AS scope_id FROM station_day_metrics) USING (scope_id, parameter, local_date)
WHERE scope = 'station' AND local_date BETWEEN DATE '2024-01-08' AND DATE '2024-03-24'
GROUP BY ALL
