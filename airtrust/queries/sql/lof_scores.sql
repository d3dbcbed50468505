-- The Local Outlier Factor from each point's 20 nearest others, found by comparing all pairs.
-- uses: numbered_points
WITH apart AS (
    SELECT a.id, b.id AS other,
           sqrt((a.x_level - b.x_level) ^ 2 + (a.x_z - b.x_z) ^ 2 + (a.x_rate - b.x_rate) ^ 2
                + (a.x_agreement - b.x_agreement) ^ 2 + (a.x_comovement - b.x_comovement) ^ 2) AS distance
    FROM numbered_points AS a JOIN numbered_points AS b USING (scope, parameter) WHERE a.id <> b.id
), lists AS (
    SELECT id, min({'rounded': round(distance * 1e10), 'other': other, 'distance': distance}, 20) AS nearest
    FROM apart GROUP BY id HAVING count(*) >= 20
), pairs AS (
    SELECT id, unnest(nearest, recursive := true) FROM lists
), densities AS (
    SELECT p.id, max(distance) AS k_distance, 1 / (1e-10 + avg(greatest(distance, l.nearest[20].distance))) AS density
    FROM pairs AS p JOIN lists AS l ON l.id = p.other GROUP BY p.id
), around AS (
    SELECT p.id, avg(density) AS mean_density FROM pairs AS p JOIN densities AS d ON d.id = p.other GROUP BY p.id
)
SELECT scope, scope_id, parameter, local_date, k_distance, mean_density / density AS lof,
       coalesce(lof >= 1.5, false) AS lof_flag
FROM numbered_points LEFT JOIN densities USING (id) LEFT JOIN around USING (id)
