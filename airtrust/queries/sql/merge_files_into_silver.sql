-- What merging the current files does to each location-day.
-- uses: current_files, merged_silver
WITH earlier AS (
    SELECT location_id, local_date, count(*) AS n FROM measurements GROUP BY ALL
), files AS (
    SELECT location_id, file_date AS local_date, version_id FROM current_files
), later AS (
    SELECT location_id, local_date, count(*) AS n, sum(value) AS value_sum FROM merged_silver GROUP BY ALL
)
SELECT location_id, local_date,
       CASE WHEN version_id IS NULL THEN 'kept' WHEN earlier.n > 0 THEN 'replaced' ELSE 'inserted' END AS action,
       coalesce(earlier.n, 0) AS rows_before, coalesce(later.n, 0) AS rows_after, value_sum
FROM earlier FULL JOIN files USING (location_id, local_date) LEFT JOIN later USING (location_id, local_date)
