-- Each rule alert judged by the health rows of its station, or of all its region's stations.
-- uses: alert_contributors
SELECT * FROM (${judged_alerts})
