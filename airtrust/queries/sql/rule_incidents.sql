-- Each station-day with the rules that it breaks.
-- uses: station_day_metrics
WITH off_unit AS (
    SELECT DISTINCT location_id, parameter, local_date, true AS wrong_unit FROM measurements
    WHERE parameter IN ('pm25', 'pm10', 'o3', 'no2', 'so2', 'co') AND unit IS DISTINCT FROM 'µg/m³'
)
SELECT location_id, parameter, local_date,
       list_filter([CASE WHEN readings_received = 0 OR missing_rate >= 0.25 OR null_rate >= 0.5 THEN 'completeness' END,
                    CASE WHEN schema_changed OR wrong_unit THEN 'conformance' END,
                    CASE WHEN file_lateness_hours > 0 THEN 'freshness' END,
                    CASE WHEN max_stuck_run >= 6 THEN 'stuck' END,
                    CASE WHEN negative_count > 0 THEN 'validity' END], lambda reason: reason IS NOT NULL) AS reasons,
       len(reasons) > 0 AS is_incident
FROM station_day_metrics LEFT JOIN off_unit USING (location_id, parameter, local_date)
