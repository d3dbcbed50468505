-- The archive key of each location-day since the station was first monitored.
SELECT location_id, day::DATE AS file_date,
       'records/csv.gz/locationid=' || location_id || strftime(day, '/year=%Y/month=%m/location-') || location_id
           || strftime(day, '-%Y%m%d.csv.gz') AS object_key
FROM stations JOIN generate_series(TIMESTAMP '2023-12-25', TIMESTAMP '2024-04-02', INTERVAL 1 DAY) AS days(day)
  ON day >= monitored_from
