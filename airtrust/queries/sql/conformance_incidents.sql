-- The violations in the raw files, with the alerts of their station and region once those files are taken in.
-- uses: conformance_violations, merged_silver, merged_fetch_log
WITH health AS (
    WITH measurements AS (SELECT * FROM merged_silver), fetch_log AS (SELECT * FROM merged_fetch_log)
    SELECT * FROM (${health_with_statuses})
)
SELECT location_id, parameter, local_date, 'E7' AS code,
       list_filter([CASE WHEN bad_values + bad_times + bad_sensor_ids > 0 THEN 'type_failure' END,
                    CASE WHEN unconvertible_units > 0 THEN 'unconvertible_unit' END,
                    CASE WHEN unit_switched THEN 'unit_switch' END], lambda signal: signal IS NOT NULL) AS signals,
       coalesce(len(reasons) > 0, false) AS rule_flagged,
       (station_status IS NOT NULL)::BIGINT + (region_status IS NOT NULL)::BIGINT AS alerts_held,
       len(list_filter([station_status, region_status], lambda status: status = 'escalated')) AS newly_held
FROM conformance_violations LEFT JOIN health USING (location_id, parameter, local_date)
WHERE is_violation
