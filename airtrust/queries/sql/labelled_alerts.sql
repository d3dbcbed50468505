-- The fused PM2.5 alerts, each marked as genuine or not by the weak labels.
-- uses: fuse_alerts, weak_labels
SELECT *, z > 0 AND EXISTS (SELECT 1 FROM weak_labels AS w JOIN stations USING (location_id)
                            WHERE label AND w.local_date = f.local_date
                              AND scope_id = CASE scope WHEN 'station' THEN location_id ELSE region_id END) AS genuine
FROM fuse_alerts AS f WHERE parameter = 'pm25'
