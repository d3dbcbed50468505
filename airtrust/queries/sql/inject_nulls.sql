-- The held-out readings, the hit ones without their value.
-- uses: marked_readings
SELECT * EXCLUDE (h, hit) REPLACE (CASE WHEN NOT hit THEN value END AS value), hit AND m.value IS NOT NULL AS corrupted
FROM marked_readings AS m WHERE severity IS NOT NULL
