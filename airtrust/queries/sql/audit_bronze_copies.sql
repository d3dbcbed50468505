-- Each key's copy in bronze against the archive's versions of it.
-- uses: current_files
WITH sources AS (
    SELECT *, 'records/csv.gz/locationid=' || location_id || strftime(file_date, '/year=%Y/month=%m/location-')
                  || location_id || strftime(file_date, '-%Y%m%d.csv.gz') AS object_key
    FROM current_files
)
SELECT object_key,
       CASE WHEN b.body IS NULL THEN 'not_copied'
            WHEN s.body IS NULL THEN 'no_source'
            WHEN s.body = b.body THEN 'identical'
            WHEN EXISTS (SELECT 1 FROM archive_files AS a
                         WHERE a.location_id = s.location_id AND a.file_date = s.file_date AND a.body = b.body)
                THEN 'superseded'
            ELSE 'differs' END AS verdict,
       strlen(s.body) AS source_bytes, strlen(b.body) AS bronze_bytes
FROM sources AS s FULL JOIN bronze_files AS b USING (object_key)
