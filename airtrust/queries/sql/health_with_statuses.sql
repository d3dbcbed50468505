-- Each health row with the statuses of its station's and its region's alert.
-- uses: station_day_metrics, rule_incidents, fuse_alerts
SELECT m.location_id, m.parameter, m.local_date, readings_received, readings_expected, max_stuck_run, i.reasons,
       own.status AS station_status, shared.status AS region_status
FROM station_day_metrics AS m
JOIN rule_incidents AS i USING (location_id, parameter, local_date)
LEFT JOIN stations USING (location_id)
LEFT JOIN fuse_alerts AS own
       ON own.scope = 'station' AND own.scope_id = m.location_id
      AND own.parameter = m.parameter AND own.local_date = m.local_date
LEFT JOIN fuse_alerts AS shared
       ON shared.scope = 'region' AND shared.scope_id = region_id
      AND shared.parameter = m.parameter AND shared.local_date = m.local_date
