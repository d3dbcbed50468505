-- The population stability index of each month from February 2024 against all readings before.
-- uses: usable_readings
WITH baselines AS (
    SELECT location_id, parameter, list(value ORDER BY value) AS old
    FROM usable_readings WHERE local_date < DATE '2024-02-01' GROUP BY ALL
), months AS (
    SELECT location_id, parameter, date_trunc('month', local_date)::DATE AS month_start, list(value) AS new
    FROM usable_readings WHERE local_date >= DATE '2024-02-01' GROUP BY ALL
), bins AS (
    SELECT *, CASE WHEN bin = 0 THEN '-inf'::DOUBLE ELSE old[(bin * len(old) + 9) // 10] END AS low,
           CASE WHEN bin = 9 THEN 'inf'::DOUBLE ELSE old[((bin + 1) * len(old) + 9) // 10] END AS high
    FROM (SELECT *, unnest(range(10)) AS bin FROM baselines JOIN months USING (location_id, parameter))
), shares AS (
    SELECT location_id, parameter, month_start, len(old) AS baseline_count, len(new) AS current_count,
           greatest(len(list_filter(old, lambda v: v > low AND v <= high)) / len(old), 1e-4) AS b,
           greatest(len(list_filter(new, lambda v: v > low AND v <= high)) / len(new), 1e-4) AS c
    FROM bins
)
SELECT * EXCLUDE (b, c), sum((c - b) * ln(c / b)) AS psi, sum((c - b) * ln(c / b)) > 0.25 AS drifted
FROM shares GROUP BY ALL
