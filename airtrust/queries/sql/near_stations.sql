-- Ordered pairs of different stations at most 25 km apart.
SELECT a.location_id, b.location_id AS other_id
FROM stations AS a JOIN stations AS b ON a.location_id <> b.location_id
WHERE sin(radians(a.lat - b.lat) / 2) ^ 2
          + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ^ 2 <= sin(25 / 6371 / 2) ^ 2
