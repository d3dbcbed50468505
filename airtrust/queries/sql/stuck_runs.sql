-- The runs of at least six readings.
-- uses: value_runs
SELECT * EXCLUDE (dates), len(dates) AS day_count FROM value_runs WHERE run_length >= 6
