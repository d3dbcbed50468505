-- Rule, outage and drift findings with their codes.
-- uses: rule_incidents, partial_outages, segment_drift
WITH signals AS (
    SELECT location_id, parameter, local_date, unnest(reasons) AS signal FROM rule_incidents
    UNION ALL
    SELECT location_id, parameter, local_date, 'volume'
    FROM rule_incidents JOIN stations USING (location_id) JOIN partial_outages USING (region_id, parameter, local_date)
    UNION ALL
    SELECT location_id, parameter, local_date, 'drift'
    FROM rule_incidents JOIN segment_drift USING (location_id, parameter) WHERE drifted AND valid_from = local_date
), codes(signal, code) AS (
    VALUES ('freshness', 'E2'), ('stuck', 'E3'), ('validity', 'E4'), ('completeness', 'E5'), ('volume', 'E6'),
           ('conformance', 'E7'), ('drift', 'E8')
)
SELECT * FROM signals JOIN codes USING (signal)
