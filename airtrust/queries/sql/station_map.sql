-- Each station's last reported position, and its alerts of the latest seven days.
-- uses: fuse_alerts
WITH fixes AS (
    SELECT location_id, lat, lon FROM measurements
    WHERE datetime_utc IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY datetime_utc DESC, lat DESC, lon DESC) = 1
), active AS (
    SELECT scope_id, status FROM fuse_alerts
    WHERE scope = 'station' AND local_date >= (SELECT max(local_date) FROM measurements) - 6
)
SELECT s.location_id, coalesce(fixes.lat, s.lat) AS lat, coalesce(fixes.lon, s.lon) AS lon,
       (SELECT max(local_date) FROM measurements AS m WHERE m.location_id = s.location_id) AS last_date,
       (SELECT count(*) FROM active WHERE scope_id = s.location_id AND status = 'escalated') AS escalated_alerts,
       (SELECT count(*) FROM active WHERE scope_id = s.location_id AND status = 'quarantined') AS quarantined_alerts
FROM stations AS s LEFT JOIN fixes USING (location_id)
