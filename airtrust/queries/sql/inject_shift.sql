-- The held-out readings, raised by a multiple of their sensor's standard deviation.
-- uses: marked_readings
SELECT * EXCLUDE (h, hit, spread)
         REPLACE (CASE WHEN corrupted THEN value + 5 * severity * spread ELSE value END AS value)
FROM (SELECT *, stddev_samp(value) OVER (PARTITION BY location_id, parameter, sensor_id, unit) AS spread,
             severity > 0 AND value IS NOT NULL AND spread IS NOT NULL AS corrupted
      FROM marked_readings)
WHERE severity IS NOT NULL
