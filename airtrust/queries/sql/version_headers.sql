-- The cleaned column names of every version that has a header.
-- uses: version_lines
SELECT version_id, list_transform(fields, lambda name: lower(trim(name, ' '))) AS names
FROM version_lines WHERE line_no = 1
