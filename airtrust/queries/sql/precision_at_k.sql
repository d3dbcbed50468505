-- Weakly labelled days among the top PM2.5 station alerts.
-- uses: rule_alerts, weak_labels, guideline_exceedance
WITH labelled AS (
    SELECT 'sustained' AS label_kind, location_id AS scope_id, local_date, true AS hit FROM weak_labels WHERE label
    UNION
    SELECT 'guideline', location_id, local_date, true FROM guideline_exceedance WHERE parameter = 'pm25' AND exceeded
), settings AS (
    SELECT label_kind, unnest([10, 50, 100, 500, 1000]) AS k FROM unnest(['sustained', 'guideline']) AS kinds(label_kind)
)
SELECT label_kind, k, count(alert_rank) AS considered, count(hit) AS hits,
       count(hit) / nullif(count(alert_rank), 0) AS precision_at_k
FROM settings
LEFT JOIN (SELECT * FROM rule_alerts WHERE scope = 'station' AND parameter = 'pm25') ON alert_rank <= k
LEFT JOIN labelled USING (label_kind, scope_id, local_date)
GROUP BY ALL
