-- The sensor-days with a reading timed before the local day began or after it ended; anywhere, if the zone is unknown.
SELECT location_id, parameter, sensor_id, local_date, count(*) AS readings,
       min(datetime_utc) AS first_time, max(datetime_utc) AS last_time, timezone,
       greatest(coalesce(epoch(timezone(timezone, local_date::TIMESTAMP)), epoch(local_date) - 14 * 3600)
                - epoch(first_time), 0) / 3600 AS hours_early,
       greatest(epoch(last_time) - coalesce(epoch(timezone(timezone, (local_date + 1)::TIMESTAMP)),
                                            epoch(local_date + 1) + 12 * 3600), 0) / 3600 AS hours_late
FROM measurements LEFT JOIN stations USING (location_id)
WHERE datetime_utc IS NOT NULL
GROUP BY location_id, parameter, sensor_id, local_date, timezone
HAVING hours_early > 0 OR hours_late > 0
