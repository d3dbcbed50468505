-- How the near stations moved on the same day.
-- uses: baseline_deviation, near_stations
SELECT a.location_id, a.parameter, a.local_date, count(b.z) AS neighbours, avg(b.z) AS neighbour_mean_z,
       avg(CASE WHEN a.z > -1e-9 THEN b.z >= 2 WHEN a.z IS NOT NULL THEN b.z <= -2 END::INT) AS coherence
FROM baseline_deviation AS a
LEFT JOIN near_stations USING (location_id)
LEFT JOIN baseline_deviation AS b
  ON b.location_id = other_id AND b.parameter = a.parameter AND b.local_date = a.local_date
GROUP BY ALL
