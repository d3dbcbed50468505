-- Each file's attempts, last status and delivery state.
WITH files AS (
    SELECT location_id, file_date, count(DISTINCT fetch_id) AS attempts,
           first(http_status ORDER BY fetched_at DESC, fetch_id DESC) AS last_status,
           min(fetched_at) FILTER (http_status = 200) AS arrived_at
    FROM fetch_log GROUP BY ALL
)
SELECT files.*,
       CASE WHEN arrived_at IS NULL THEN 'absent'
            WHEN timezone IS NULL THEN 'unlisted'
            WHEN arrived_at > timezone(timezone, (file_date + 1)::TIMESTAMP) + INTERVAL 72 HOURS THEN 'late'
            ELSE 'on_time' END AS delivery
FROM files LEFT JOIN stations USING (location_id)
