-- Each quarantined alert with the votes of those who judged its station, or any station of its region.
-- uses: fuse_alerts
WITH verdicts AS (
    SELECT * FROM alert_reviews LEFT JOIN stations USING (location_id) WHERE genuine IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, parameter, local_date, reviewer
                               ORDER BY reviewed_at DESC, review_id DESC) = 1
), votes AS (
    SELECT 'station' AS scope, location_id AS scope_id, parameter, local_date, genuine, reviewed_at FROM verdicts
    UNION ALL
    SELECT 'region', region_id, parameter, local_date, bool_or(genuine), max(reviewed_at)
    FROM verdicts GROUP BY region_id, parameter, local_date, reviewer
)
SELECT scope, scope_id, parameter, local_date, reasons,
       count(*) FILTER (genuine) AS genuine_votes, count(*) FILTER (NOT genuine) AS false_votes,
       CASE WHEN count(genuine) = 0 THEN 'unreviewed' WHEN count(genuine) = 1 THEN 'needs_second'
            WHEN bool_and(genuine) THEN 'confirmed' WHEN bool_or(genuine) THEN 'disputed'
            ELSE 'dismissed' END AS review_state,
       max(reviewed_at) AS last_reviewed_at
FROM fuse_alerts LEFT JOIN votes USING (scope, scope_id, parameter, local_date)
WHERE status = 'quarantined' GROUP BY scope, scope_id, parameter, local_date, reasons
