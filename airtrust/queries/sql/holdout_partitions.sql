-- Each location-day's assignment.
-- uses: marked_readings
SELECT location_id, local_date, severity IS NOT NULL AS held_out, severity, count(*) AS row_count,
       count(*) FILTER (hit) AS hit_rows
FROM marked_readings GROUP BY ALL
