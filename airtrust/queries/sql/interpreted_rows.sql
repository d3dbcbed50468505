-- Every raw row beside its typed values, unit spelling and conversion factor.
-- uses: read_bronze_files
WITH typed AS (
    SELECT raw, file_location_id AS location_id, file_date AS local_date,
           CASE WHEN regexp_full_match(raw.sensors_id, ' *[0-9]+ *') THEN try_cast(raw.sensors_id AS BIGINT) END
               AS sensor_id,
           regexp_extract(trim(raw.datetime, ' '),
                          '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?)(Z|[+-]\d\d:\d\d)?$',
                          ['clock', 'zone']) AS stamp,
           list_transform([raw.lat, raw.lon, raw.value], lambda text:
               CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                         AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END) AS numbers,
           nullif(regexp_replace(lower(raw.parameter), '[^a-z0-9]', '', 'g'), '') AS parameter,
           nullif(translate(lower(trim(raw.units, ' ')), 'µμ³', 'uu3'), '') AS spelling
    FROM read_bronze_files AS raw
)
SELECT typed.* EXCLUDE (stamp, numbers), numbers[1] AS lat, numbers[2] AS lon, numbers[3] AS value, factor,
       try_cast(stamp.clock || coalesce(nullif(stamp.zone, ''), 'Z') AS TIMESTAMPTZ) AS datetime_utc
FROM typed LEFT JOIN unit_factors AS u ON u.parameter = typed.parameter AND u.unit = spelling
