-- The readings of the held-out location-days that are not removed.
-- uses: marked_readings
SELECT * EXCLUDE (h, hit) FROM marked_readings WHERE h // 25 % 4 >= 4 * severity
