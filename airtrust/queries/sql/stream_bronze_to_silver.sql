-- The totals of each location-day whose file has data lines.
-- uses: conform_bronze_to_silver
SELECT location_id, local_date, count(*) AS row_count, count(*) - count(value) AS null_values,
       count(*) - count(datetime_utc) AS null_times, sum(value) AS value_sum
FROM conform_bronze_to_silver GROUP BY ALL
