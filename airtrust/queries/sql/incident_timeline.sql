-- Consecutive days with one reason as episodes.
-- uses: rule_incidents
WITH marked AS (
    SELECT *, local_date - row_number() OVER (PARTITION BY location_id, parameter, reason ORDER BY local_date)::INT
                  AS episode
    FROM (SELECT location_id, parameter, local_date, unnest(reasons) AS reason FROM rule_incidents)
)
SELECT location_id, parameter, reason, min(local_date) AS start_date, max(local_date) AS end_date,
       count(*) AS day_count, max(local_date) = (SELECT max(local_date) FROM measurements) AS ongoing
FROM marked GROUP BY location_id, parameter, reason, episode
