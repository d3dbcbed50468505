-- The held-out readings, the hit concentrations divided by 1000.
-- uses: marked_readings
SELECT * EXCLUDE (h, hit) REPLACE (CASE WHEN corrupted THEN value / 1000 ELSE value END AS value)
FROM (SELECT *, hit AND unit IS NOT DISTINCT FROM 'µg/m³' AND value IS NOT NULL AS corrupted
      FROM marked_readings WHERE severity IS NOT NULL)
