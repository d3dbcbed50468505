-- Expected files per provider and month, by whether they came on time.
-- uses: expected_manifest, arrival_ledger
SELECT provider, date_trunc('month', file_date)::DATE AS month_start, count(*) AS expected_files,
       count(*) FILTER (file_lateness_hours <= 0) AS on_time,
       count(*) FILTER (file_lateness_hours > 0) AS late,
       count(*) FILTER (arrived_at IS NULL) AS never_arrived,
       count(*) FILTER (file_lateness_hours <= 0) / count(*) AS on_time_share,
       median(file_lateness_hours) FILTER (file_lateness_hours > 0) AS median_late_hours,
       max(file_lateness_hours) FILTER (file_lateness_hours > 0) AS worst_late_hours
FROM expected_manifest JOIN stations USING (location_id) LEFT JOIN arrival_ledger USING (location_id, file_date)
WHERE file_date <= DATE '2024-03-26'
GROUP BY ALL
