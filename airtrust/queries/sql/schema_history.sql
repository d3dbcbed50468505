-- Each location's logged headers in date order, with what changed.
WITH headers AS (
    SELECT location_id, file_date, string_split(header_line, ',') AS column_names
    FROM fetch_log WHERE http_status = 200 AND header_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, file_date ORDER BY fetched_at, fetch_id) = 1
), compared AS (
    SELECT *, lag(column_names, 1, column_names) OVER (PARTITION BY location_id ORDER BY file_date) AS earlier
    FROM headers
)
SELECT location_id, file_date, column_names, column_names <> earlier AS schema_changed,
       1 + count(*) FILTER (column_names <> earlier) OVER (PARTITION BY location_id ORDER BY file_date)
           AS schema_version,
       list_sort(list_distinct(list_filter(column_names, lambda n: NOT list_contains(earlier, n)))) AS added_columns,
       list_sort(list_distinct(list_filter(earlier, lambda n: NOT list_contains(column_names, n)))) AS removed_columns
FROM compared
