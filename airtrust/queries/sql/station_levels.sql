-- Each station's daily mean, peak and count per pollutant.
-- uses: usable_readings
SELECT location_id, parameter, local_date, avg(value) AS level, max(value) AS peak, count(*) AS readings
FROM usable_readings GROUP BY ALL
