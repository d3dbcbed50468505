-- The fused alerts, numbered within each status.
-- uses: fuse_alerts
SELECT scope, scope_id, parameter, local_date, status,
       row_number() OVER (PARTITION BY status
                          ORDER BY local_date DESC, scope = 'station', abs(z) DESC, scope_id, parameter)
           AS queue_position,
       z, reasons, location_name, provider, trust_score
FROM fuse_alerts LEFT JOIN stations ON location_id = CASE WHEN scope = 'station' THEN scope_id END
