-- The data lines of the current files, with fields bound by header name.
-- uses: current_files, version_lines, version_headers
SELECT f.location_id AS file_location_id, file_date,
       nullif(fields[list_position(names, 'location_id')], '') AS location_id,
       nullif(fields[list_position(names, 'sensors_id')], '') AS sensors_id,
       nullif(fields[list_position(names, 'location')], '') AS location,
       nullif(fields[list_position(names, 'datetime')], '') AS datetime,
       nullif(fields[list_position(names, 'lat')], '') AS lat,
       nullif(fields[list_position(names, 'lon')], '') AS lon,
       nullif(fields[list_position(names, 'parameter')], '') AS parameter,
       nullif(fields[list_position(names, 'units')], '') AS units,
       nullif(fields[list_position(names, 'value')], '') AS value
FROM current_files AS f JOIN version_headers USING (version_id) JOIN version_lines USING (version_id)
WHERE line_no > 1
