-- Each file's first successful fetch against its deadline.
WITH arrivals AS (
    SELECT location_id, file_date, fetched_at AS arrived_at, size_bytes,
           timezone(timezone, (file_date + 1)::TIMESTAMP) + INTERVAL 72 HOURS AS due_at
    FROM fetch_log LEFT JOIN stations USING (location_id)
    WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY location_id, file_date ORDER BY fetched_at, fetch_id) = 1
)
SELECT *, (epoch_us(arrived_at) - epoch_us(due_at)) / 3.6e9 AS file_lateness_hours,
       (SELECT count(DISTINCT fetch_id) FROM fetch_log AS f
        WHERE f.location_id = a.location_id AND f.file_date = a.file_date
          AND http_status IS DISTINCT FROM 200 AND fetched_at < arrived_at) AS failed_attempts
FROM arrivals AS a
