-- People's verdicts on the top station alerts.
-- uses: rule_alerts
WITH ranked AS (
    SELECT scope_id AS location_id, parameter, local_date,
           row_number() OVER (ORDER BY abs(z) DESC, scope_id, parameter, local_date) AS place
    FROM rule_alerts WHERE scope = 'station'
), latest AS (
    SELECT * FROM alert_reviews WHERE genuine IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, parameter, local_date, reviewer
                               ORDER BY reviewed_at DESC, review_id DESC) = 1
), verdicts AS (
    SELECT location_id, parameter, local_date, count(*) AS people, count(*) FILTER (genuine) AS ayes
    FROM latest GROUP BY ALL HAVING count(*) >= 2
)
SELECT k, count(place) AS considered, count(people) AS reviewed, count(*) FILTER (ayes IN (0, people)) AS agreed,
       count(*) FILTER (ayes = people) AS confirmed,
       confirmed / nullif(reviewed, 0) AS precision_at_k, agreed / nullif(reviewed, 0) AS agreement_rate
FROM unnest([10, 50, 100, 500, 1000]) AS ks(k)
LEFT JOIN ranked ON place <= k
LEFT JOIN verdicts USING (location_id, parameter, local_date)
GROUP BY k
