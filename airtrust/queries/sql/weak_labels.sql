-- PM2.5 above twice the seasonal norm, at three stations of a region, on two days running.
-- uses: station_levels, seasonal_norms
WITH days AS (
    SELECT location_id, local_date, level, norm, norm > 0 AND level - 2 * norm > 1e-9 AS elevated, region_id
    FROM station_levels JOIN seasonal_norms USING (location_id, parameter) LEFT JOIN stations USING (location_id)
    WHERE parameter = 'pm25' AND month_of_year = month(local_date)
), widespread AS (
    SELECT region_id, local_date FROM days WHERE elevated GROUP BY ALL HAVING count(*) >= 3
)
SELECT * EXCLUDE (region_id),
       elevated AND EXISTS (SELECT 1 FROM widespread AS a JOIN widespread AS b USING (region_id)
                            WHERE a.region_id = d.region_id AND a.local_date = d.local_date
                              AND abs(a.local_date - b.local_date) = 1) AS label
FROM days AS d
