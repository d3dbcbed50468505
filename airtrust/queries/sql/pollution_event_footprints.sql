-- Rising station alerts, chained when they are near and at most a day apart.
-- uses: fuse_alerts, near_stations
WITH RECURSIVE rises AS (
    SELECT *, row_number() OVER (ORDER BY local_date, scope_id, parameter) AS id
    FROM fuse_alerts WHERE scope = 'station' AND z > 0
), links AS (
    SELECT a.id, b.id AS other FROM rises AS a JOIN rises AS b USING (parameter)
    WHERE abs(a.local_date - b.local_date) <= 1
      AND (a.scope_id = b.scope_id
           OR EXISTS (SELECT 1 FROM near_stations WHERE location_id = a.scope_id AND other_id = b.scope_id))
), reached(id, origin) AS (
    SELECT id, id FROM rises
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT parameter, min(local_date) AS start_date, first(scope_id ORDER BY local_date, scope_id) AS first_location_id,
       max(local_date) AS end_date, count(*) AS alert_count, count(*) FILTER (status = 'escalated') AS escalated_alerts,
       count(DISTINCT scope_id) AS station_count, max(z) AS peak_z
FROM rises JOIN (SELECT id, min(origin) AS event FROM reached GROUP BY id) USING (id)
GROUP BY parameter, event
