-- The hand-reported events that a matching signal covers, per code.
-- uses: degradation_signals, platform_outage_days
WITH reports AS (
    SELECT upper(trim(code, ' ')) AS code, location_id, parameter,
           coalesce(start_date, DATE '-infinity') AS first_day, coalesce(end_date, DATE 'infinity') AS last_day
    FROM known_events
), judged AS (
    SELECT code,
           (code = 'E1' AND EXISTS (SELECT 1 FROM platform_outage_days
                                    WHERE is_discontinuity AND fetch_date BETWEEN first_day AND last_day))
           OR EXISTS (SELECT 1 FROM degradation_signals AS s
                      WHERE s.code = r.code AND s.location_id = coalesce(r.location_id, s.location_id)
                        AND s.parameter = coalesce(r.parameter, s.parameter)
                        AND local_date BETWEEN first_day AND last_day) AS found
    FROM reports AS r
)
SELECT code, count(*) AS event_count, count(*) FILTER (found) AS detected, detected / event_count AS detection_rate
FROM judged GROUP BY code
