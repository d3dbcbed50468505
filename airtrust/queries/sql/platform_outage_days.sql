-- Fetch outcomes per UTC day.
SELECT timezone('UTC', fetched_at)::DATE AS fetch_date, count(*) AS attempts,
       count(*) FILTER (http_status = 200) AS succeeded,
       count(*) FILTER (http_status = 404) AS not_found,
       count(*) FILTER (http_status = 410) AS gone,
       count(*) FILTER (coalesce(http_status, 0) NOT IN (200, 404, 410)) AS other_failures,
       count(DISTINCT location_id) AS locations,
       count(DISTINCT location_id) FILTER (http_status = 410) AS gone_locations,
       2 * gone_locations >= locations AS is_discontinuity
FROM (SELECT DISTINCT * FROM fetch_log)
GROUP BY fetch_date
