-- The fused alerts of stations.
-- uses: fuse_alerts
SELECT scope_id AS location_id, parameter, local_date, z, reasons, status, trust_score
FROM fuse_alerts WHERE scope = 'station'
