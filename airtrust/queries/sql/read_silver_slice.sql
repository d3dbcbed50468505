-- One week of the readings of one time zone's stations.
SELECT * FROM measurements
WHERE local_date BETWEEN DATE '2024-02-26' AND DATE '2024-03-03'
  AND location_id IN (SELECT location_id FROM stations WHERE timezone = 'Europe/Berlin')
