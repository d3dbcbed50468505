-- The held-out readings that are not hit.
-- uses: marked_readings
SELECT * EXCLUDE (h, hit) FROM marked_readings WHERE severity IS NOT NULL AND NOT hit
