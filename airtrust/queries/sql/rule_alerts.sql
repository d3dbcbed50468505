-- The station and region days at least three standard deviations from their baseline.
-- uses: baseline_deviation, regional_levels
WITH scoped AS (
    SELECT 'station' AS scope, location_id AS scope_id, parameter, local_date, level, z FROM baseline_deviation
    UNION ALL
    SELECT 'region', region_id, parameter, local_date, level, z FROM regional_levels
)
SELECT *, CASE WHEN z > 0 THEN 'rise' ELSE 'drop' END AS direction,
       row_number() OVER (PARTITION BY scope, parameter ORDER BY abs(z) DESC, scope_id, local_date) AS alert_rank
FROM scoped WHERE abs(z) >= 3
