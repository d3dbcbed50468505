-- The current files' lines by parameter and unit spelling, with the factor that converts them.
-- uses: interpreted_rows
SELECT parameter, spelling AS unit_spelling, factor, count(DISTINCT (location_id, local_date)) AS file_count,
       count(*) AS lines, min(local_date) AS first_date, max(local_date) AS last_date
FROM interpreted_rows WHERE parameter IS NOT NULL AND spelling IS NOT NULL GROUP BY ALL
