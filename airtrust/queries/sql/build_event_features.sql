-- Station and region features in one table.
-- uses: baseline_deviation, regional_levels, cross_station_agreement, spatial_coherence
WITH scoped AS (
    SELECT 'station' AS scope, location_id AS scope_id, parameter, local_date, level, z, rate, agreement, coherence
    FROM baseline_deviation
    JOIN cross_station_agreement USING (location_id, parameter, local_date)
    JOIN spatial_coherence USING (location_id, parameter, local_date)
    UNION ALL
    SELECT 'region', region_id, parameter, local_date, level, z, rate, NULL, NULL FROM regional_levels
), partners AS (
    SELECT scope, scope_id, local_date, z AS partner_z,
           CASE parameter WHEN 'pm25' THEN 'pm10' WHEN 'pm10' THEN 'pm25' END AS parameter
    FROM scoped
)
SELECT scoped.*, CASE WHEN z + partner_z IS NOT NULL THEN z >= 2 AND partner_z >= 2 END AS comovement
FROM scoped LEFT JOIN partners USING (scope, scope_id, parameter, local_date)
