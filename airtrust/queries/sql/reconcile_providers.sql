-- Spellings, main unit, unreadable values and cadence per provider and parameter.
-- uses: interpreted_rows
WITH sent AS (
    SELECT r.*, provider FROM interpreted_rows AS r LEFT JOIN stations USING (location_id) WHERE parameter IS NOT NULL
), totals AS (
    SELECT provider, parameter, count(*) AS readings,
           list_sort(list_distinct(list(raw.parameter))) AS raw_parameters,
           list_sort(list_distinct(list(raw.units))) AS raw_units,
           count(raw.value) - count(value) AS non_numeric
    FROM sent GROUP BY ALL
), gaps AS (
    SELECT provider, parameter,
           (micros - lag(micros) OVER (PARTITION BY location_id, parameter, sensor_id ORDER BY micros)) / 1e6 AS gap
    FROM (SELECT DISTINCT provider, location_id, parameter, sensor_id, epoch_us(datetime_utc) AS micros
          FROM sent WHERE sensor_id IS NOT NULL)
), with_units AS (
    SELECT *,
           (SELECT spelling FROM sent AS s
            WHERE s.provider IS NOT DISTINCT FROM t.provider AND s.parameter = t.parameter AND spelling IS NOT NULL
            GROUP BY spelling ORDER BY count(*) DESC, spelling LIMIT 1) AS main_unit,
           (SELECT spelling FROM sent AS s WHERE s.parameter = t.parameter AND spelling IS NOT NULL
            GROUP BY spelling ORDER BY count(*) DESC, spelling LIMIT 1) AS usual_unit
    FROM totals AS t
)
SELECT provider, parameter, readings, raw_parameters, raw_units, main_unit, main_unit <> usual_unit AS unit_differs,
       non_numeric,
       (SELECT median(gap) FROM gaps AS g
        WHERE g.provider IS NOT DISTINCT FROM t.provider AND g.parameter = t.parameter) AS median_gap_seconds
FROM with_units AS t
