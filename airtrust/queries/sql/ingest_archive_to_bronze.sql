-- Each expected file of the intake week: kept in bronze, copied from the archive, or missing.
-- uses: expected_manifest, current_files
SELECT location_id, file_date, object_key,
       CASE WHEN b.body IS NOT NULL THEN 'kept' WHEN f.body IS NOT NULL THEN 'copied' ELSE 'missing' END AS status,
       coalesce(stored_at, published_at) AS arrived_at, sha256(coalesce(b.body, f.body)) AS text_sha256
FROM expected_manifest
LEFT JOIN bronze_files AS b USING (object_key)
LEFT JOIN current_files AS f USING (location_id, file_date)
WHERE file_date >= DATE '2024-03-27'
