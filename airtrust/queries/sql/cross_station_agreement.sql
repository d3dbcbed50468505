-- How the other stations of the region moved on the same day.
-- uses: baseline_deviation
WITH placed AS (
    SELECT d.*, region_id FROM baseline_deviation AS d LEFT JOIN stations USING (location_id)
)
SELECT a.location_id, a.parameter, a.local_date, count(b.z) AS peers,
       avg(CASE WHEN a.z > -1e-9 THEN b.z >= 2 WHEN a.z IS NOT NULL THEN b.z <= -2 END::INT) AS agreement
FROM placed AS a
LEFT JOIN placed AS b ON b.region_id = a.region_id AND b.parameter = a.parameter AND b.local_date = a.local_date
                     AND b.location_id <> a.location_id
GROUP BY ALL
