-- False alerts quarantined and genuine alerts escalated, per scope.
-- uses: labelled_alerts
SELECT scope, count(*) FILTER (NOT genuine) AS false_alerts,
       count(*) FILTER (NOT genuine AND status = 'quarantined') AS false_quarantined,
       count(*) FILTER (genuine) AS genuine_alerts,
       count(*) FILTER (genuine AND status = 'escalated') AS genuine_escalated,
       false_quarantined / nullif(false_alerts, 0) AS reduction,
       genuine_escalated / nullif(genuine_alerts, 0) AS retention
FROM labelled_alerts GROUP BY scope
