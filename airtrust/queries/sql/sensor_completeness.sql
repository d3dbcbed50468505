-- Readings received and expected for each sensor and calendar day.
WITH counts AS (
    SELECT location_id, parameter, sensor_id, local_date, count(*) AS n
    FROM measurements WHERE parameter IS NOT NULL GROUP BY ALL
), lives AS (
    SELECT location_id, parameter, sensor_id, min(local_date) AS first_date, max(local_date) AS last_date
    FROM counts WHERE sensor_id IS NOT NULL GROUP BY ALL
), spans AS (
    SELECT *, coalesce((SELECT min(b.first_date) - 1 FROM lives AS b
                        WHERE b.location_id = a.location_id AND b.parameter = a.parameter
                          AND b.first_date > a.last_date),
                       (SELECT max(local_date) FROM measurements)) AS final_date
    FROM lives AS a
), calendar AS (
    SELECT location_id, parameter, sensor_id,
           first_date + unnest(generate_series(0, final_date - first_date))::INT AS local_date
    FROM spans
), history AS (
    SELECT location_id, parameter, sensor_id, c.local_date, list(n ORDER BY e.local_date DESC)[1:14] AS latest
    FROM calendar AS c JOIN counts AS e USING (location_id, parameter, sensor_id)
    WHERE e.local_date < c.local_date GROUP BY ALL
)
SELECT location_id, parameter, sensor_id, local_date, coalesce(n, 0) AS readings_received,
       CASE WHEN len(latest) >= 3 THEN list_median(latest) END AS readings_expected,
       1 - readings_received / readings_expected AS missing_rate
FROM calendar
LEFT JOIN counts USING (location_id, parameter, sensor_id, local_date)
LEFT JOIN history USING (location_id, parameter, sensor_id, local_date)
UNION ALL
SELECT *, NULL, NULL FROM counts WHERE sensor_id IS NULL
