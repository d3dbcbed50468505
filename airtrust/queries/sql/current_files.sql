-- Each file's current version: the latest published, ties to the highest id.
SELECT * FROM archive_files
QUALIFY row_number() OVER (PARTITION BY location_id, file_date ORDER BY published_at DESC, version_id DESC) = 1
