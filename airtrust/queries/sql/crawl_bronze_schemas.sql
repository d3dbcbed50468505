-- Each current file's structure, against the expected columns and the location's previous header.
-- uses: current_files, version_lines, version_headers
WITH files AS (
    SELECT location_id, file_date, names, coalesce(names, []) AS column_names,
           (SELECT count(*) FROM version_lines AS l WHERE l.version_id = f.version_id AND line_no > 1) AS row_count,
           ['location_id', 'sensors_id', 'location', 'datetime', 'lat', 'lon', 'parameter', 'units', 'value'] AS usual,
           lag(names IGNORE NULLS) OVER (PARTITION BY location_id ORDER BY file_date) AS earlier
    FROM current_files AS f LEFT JOIN version_headers USING (version_id)
)
SELECT location_id, file_date, column_names, row_count,
       list_filter(usual, lambda name: NOT list_contains(column_names, name)) AS missing_columns,
       list_filter(column_names, lambda name: NOT list_contains(usual, name)) AS extra_columns,
       coalesce(names <> earlier, false) AS schema_changed
FROM files
