-- The unquoted fields of every line of every version. Empty lines are skipped, and line 1 is the header.
WITH files AS (
    SELECT version_id,
           list_filter(regexp_split_to_array(regexp_replace(body, '^' || chr(65279), ''), '\r?\n'),
                       lambda line: line <> '') AS lines
    FROM archive_files
), numbered AS (
    SELECT version_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files
)
SELECT version_id, line_no,
       list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                      lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END)
           AS fields
FROM numbered
