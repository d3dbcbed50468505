-- The fetch log, followed by one successful fetch for each published version.
-- uses: version_headers
SELECT * REPLACE (fetch_id::HUGEINT AS fetch_id) FROM fetch_log
UNION ALL BY NAME
SELECT (SELECT coalesce(max(fetch_id), 0)::HUGEINT FROM fetch_log) + row_number() OVER (ORDER BY version_id) AS fetch_id,
       location_id, file_date, published_at AS fetched_at, 200 AS http_status,
       array_to_string(names, ',') AS header_line
FROM archive_files LEFT JOIN version_headers USING (version_id)
