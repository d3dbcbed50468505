-- The expected files without a successful fetch by noon on 2024-03-29.
-- uses: expected_manifest
WITH due AS (
    SELECT m.*, timezone(timezone, (file_date + 1)::TIMESTAMP) + INTERVAL 72 HOURS AS due_at
    FROM expected_manifest AS m JOIN stations USING (location_id)
    WHERE file_date <= DATE '2024-03-26'
), so_far AS (
    SELECT * FROM fetch_log WHERE fetched_at <= TIMESTAMPTZ '2024-03-29 12:00:00+00'
)
SELECT location_id, file_date, object_key, due_at,
       CASE WHEN due_at < TIMESTAMPTZ '2024-03-29 12:00:00+00' THEN 'overdue' ELSE 'pending' END AS status,
       count(DISTINCT fetch_id) AS attempts
FROM due LEFT JOIN so_far USING (location_id, file_date)
GROUP BY ALL HAVING count(*) FILTER (http_status = 200) = 0
