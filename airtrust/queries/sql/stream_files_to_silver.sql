-- The version in force of each file, and a summary of its silver rows.
-- uses: current_files, conform_bronze_to_silver
SELECT f.location_id, file_date AS local_date, version_id, count(s.location_id) AS row_count,
       count(s.location_id) - count(value) AS null_values, count(s.location_id) - count(datetime_utc) AS null_times,
       sum(value) AS value_sum
FROM current_files AS f
LEFT JOIN conform_bronze_to_silver AS s ON s.location_id = f.location_id AND s.local_date = file_date
GROUP BY ALL
