-- Each station level against the median of the other providers' positive levels in its region.
-- uses: station_levels
WITH placed AS (
    SELECT location_id, parameter, local_date, level, region_id, provider
    FROM station_levels LEFT JOIN stations USING (location_id)
)
SELECT own.location_id, own.parameter, own.local_date, own.level, count(peer.level) AS peers,
       CASE WHEN peers >= 3 THEN median(peer.level) END AS peer_level,
       CASE WHEN own.level > 1e-9 THEN own.level / peer_level END AS ratio,
       CASE WHEN ratio IS NULL THEN 'unjudged' WHEN ratio > 100 THEN 'too_high' WHEN ratio < 0.01 THEN 'too_low'
            ELSE 'consistent' END AS verdict
FROM placed AS own
LEFT JOIN placed AS peer
       ON peer.region_id = own.region_id AND peer.parameter = own.parameter AND peer.local_date = own.local_date
      AND peer.provider <> own.provider AND peer.level > 1e-9
GROUP BY own.location_id, own.parameter, own.local_date, own.level
