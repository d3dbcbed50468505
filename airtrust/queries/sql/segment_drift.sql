-- Both drift statistics of each segment against the segment before.
-- uses: usable_readings, metadata_segments
WITH segmented AS (
    SELECT location_id, parameter, segment_no, valid_from, value
    FROM usable_readings JOIN metadata_segments USING (location_id)
    WHERE local_date >= valid_from AND (valid_to IS NULL OR local_date <= valid_to)
), samples AS (
    SELECT * EXCLUDE (value), list(value ORDER BY value) AS sample FROM segmented GROUP BY ALL
), bins AS (
    SELECT *, CASE WHEN bin = 0 THEN '-inf'::DOUBLE ELSE old[(bin * len(old) + 9) // 10] END AS low,
           CASE WHEN bin = 9 THEN 'inf'::DOUBLE ELSE old[((bin + 1) * len(old) + 9) // 10] END AS high
    FROM (SELECT b.* EXCLUDE (sample), a.sample AS old, b.sample AS new, unnest(range(10)) AS bin
          FROM samples AS a JOIN samples AS b USING (location_id, parameter) WHERE b.segment_no = a.segment_no + 1)
), shares AS (
    SELECT location_id, parameter, segment_no, valid_from, len(old) AS baseline_count, len(new) AS current_count,
           greatest(len(list_filter(old, lambda v: v > low AND v <= high)) / len(old), 1e-4) AS b,
           greatest(len(list_filter(new, lambda v: v > low AND v <= high)) / len(new), 1e-4) AS c
    FROM bins
), stability AS (
    SELECT * EXCLUDE (b, c), sum((c - b) * ln(c / b)) AS psi FROM shares GROUP BY ALL
), gaps AS (
    SELECT location_id, parameter, segment_no + old AS segment_no,
           abs(sum(old) OVER upto / sum(old) OVER whole - sum(1 - old) OVER upto / sum(1 - old) OVER whole) AS gap
    FROM (SELECT *, unnest([0, 1]) AS old FROM segmented)
    WINDOW whole AS (PARTITION BY location_id, parameter, segment_no + old), upto AS (whole ORDER BY value)
)
SELECT *, psi > 0.25 AND ks > 1.358 * sqrt(1 / baseline_count + 1 / current_count) AS drifted
FROM stability
JOIN (SELECT * EXCLUDE (gap), max(gap) AS ks FROM gaps GROUP BY ALL) USING (location_id, parameter, segment_no)
