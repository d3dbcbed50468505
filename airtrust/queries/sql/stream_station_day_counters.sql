-- The health counters of each station-day that has rows.
SELECT location_id, parameter, local_date, count(*) AS readings_received, count(*) - count(value) AS null_count,
       count(*) FILTER (value < 0 AND parameter IN ('pm25', 'pm10', 'o3', 'no2', 'so2', 'co')) AS negative_count,
       CASE WHEN count(value) > 1 AND min(value) = max(value) THEN 0 ELSE var_samp(value) END AS value_variance,
       max(datetime_utc) AS last_time
FROM measurements WHERE parameter IS NOT NULL GROUP BY ALL
