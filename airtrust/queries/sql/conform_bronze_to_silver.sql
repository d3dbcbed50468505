-- One silver row for each data line of the current files.
-- uses: interpreted_rows
SELECT location_id, sensor_id, raw.location AS location_name, datetime_utc, lat, lon, parameter,
       value * coalesce(factor, 1) AS value,
       CASE WHEN factor IS NULL THEN nullif(trim(raw.units, ' '), '') ELSE 'µg/m³' END AS unit, local_date
FROM interpreted_rows
