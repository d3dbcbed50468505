-- The raw lines of the files of March 2024, by location, parameter and unit as written.
-- uses: read_bronze_files
SELECT file_location_id, parameter, units, count(*) AS line_count, count(*) - count(value) AS empty_values,
       count(DISTINCT file_date) AS file_count, min(file_date) AS first_date, max(file_date) AS last_date
FROM read_bronze_files WHERE strftime(file_date, '%Y-%m') = '2024-03' GROUP BY ALL
