-- The sets of stations joined by chains of near stations.
-- uses: near_stations
WITH RECURSIVE reached(location_id, origin) AS (
    SELECT location_id, location_id FROM stations
    UNION
    SELECT other_id, origin FROM reached JOIN near_stations USING (location_id)
), members AS (
    SELECT location_id, min(origin) AS neighbourhood_id FROM reached GROUP BY ALL
)
SELECT location_id, neighbourhood_id, count(*) OVER whole AS station_count,
       count(DISTINCT region_id) OVER whole AS region_count
FROM members JOIN stations USING (location_id)
WINDOW whole AS (PARTITION BY neighbourhood_id)
