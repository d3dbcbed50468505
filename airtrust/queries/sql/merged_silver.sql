-- The readings so far, with every location-day that has a file replaced by that file's rows.
-- uses: current_files, conform_bronze_to_silver
SELECT m.* FROM measurements AS m
ANTI JOIN current_files AS f ON f.location_id = m.location_id AND f.file_date = m.local_date
UNION ALL BY NAME
SELECT * FROM conform_bronze_to_silver
