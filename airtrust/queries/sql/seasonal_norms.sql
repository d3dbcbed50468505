-- The median daily level per station, pollutant and month of the year.
-- uses: station_levels
SELECT location_id, parameter, month(local_date)::INT AS month_of_year, count(*) AS day_count, median(level) AS norm
FROM station_levels GROUP BY ALL
