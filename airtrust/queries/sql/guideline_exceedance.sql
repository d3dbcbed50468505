-- Each station-day's worst rolling mean of hourly means, per guideline.
-- uses: usable_readings
WITH hours AS (
    SELECT location_id, parameter, floor(epoch(datetime_utc) / 3600)::BIGINT AS hour_no, avg(value) AS mean,
           list(DISTINCT local_date) AS dates
    FROM usable_readings WHERE datetime_utc IS NOT NULL GROUP BY ALL
), rolling AS (
    SELECT guideline, limit_value, location_id, parameter, hour_no + later AS hour_no, avg(mean) AS rolling_mean
    FROM (SELECT *, unnest(range(window_hours)) AS later FROM hours JOIN guideline_limits USING (parameter))
    GROUP BY ALL
)
SELECT guideline, location_id, local_date, parameter, max(rolling_mean) AS worst_mean,
       max(rolling_mean - limit_value) > 1e-9 AS exceeded
FROM (SELECT *, unnest(dates) AS local_date FROM hours) JOIN rolling USING (location_id, parameter, hour_no)
GROUP BY ALL
