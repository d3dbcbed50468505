-- The region-days on which at most half of the expected stations had a level.
-- uses: sensor_completeness, station_levels, regional_levels
WITH expected AS (
    SELECT region_id, parameter, local_date, count(DISTINCT location_id) AS expected_stations
    FROM sensor_completeness JOIN stations USING (location_id) GROUP BY ALL
), paired AS (
    SELECT region_id, parameter, today.local_date, avg(today.level - yesterday.level) AS like_for_like_change
    FROM station_levels AS today
    JOIN station_levels AS yesterday USING (location_id, parameter) JOIN stations USING (location_id)
    WHERE yesterday.local_date = today.local_date - 1 GROUP BY ALL
), yesterday AS (
    SELECT region_id, parameter, local_date + 1 AS local_date, level AS earlier FROM regional_levels
)
SELECT region_id, parameter, local_date, expected_stations, station_count AS reporting_stations,
       level - earlier AS naive_change, like_for_like_change,
       level - earlier - like_for_like_change AS composition_effect
FROM regional_levels
JOIN expected USING (region_id, parameter, local_date)
LEFT JOIN paired USING (region_id, parameter, local_date)
LEFT JOIN yesterday USING (region_id, parameter, local_date)
WHERE 2 * station_count <= expected_stations
