-- Each station's history, cut at moves of over 100 metres and at sensor replacements.
WITH positions AS (
    SELECT location_id, local_date, radians(median(lat)) AS y, radians(median(lon)) AS x
    FROM measurements WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT *, lag(y) OVER days AS y0, lag(x) OVER days AS x0
    FROM positions WINDOW days AS (PARTITION BY location_id ORDER BY local_date)
), lives AS (
    SELECT location_id, parameter, sensor_id, min(local_date) AS first_date, max(local_date) AS last_date
    FROM measurements WHERE parameter IS NOT NULL AND sensor_id IS NOT NULL GROUP BY ALL
), starts AS (
    SELECT location_id, min(local_date) AS valid_from, 'first' AS cause FROM measurements GROUP BY location_id
    UNION ALL
    SELECT location_id, local_date, 'move' FROM steps
    WHERE sin((y - y0) / 2) ^ 2 + cos(y) * cos(y0) * sin((x - x0) / 2) ^ 2 > sin(0.1 / 6371 / 2) ^ 2
    UNION ALL
    SELECT location_id, min(b.first_date), 'swap' FROM lives AS a JOIN lives AS b USING (location_id, parameter)
    WHERE b.first_date > a.last_date GROUP BY location_id, parameter, a.sensor_id
)
SELECT location_id, row_number() OVER history AS segment_no, valid_from, lead(valid_from) OVER history - 1 AS valid_to,
       bool_or(cause = 'move') AS relocated, bool_or(cause = 'swap') AS sensor_replaced
FROM starts GROUP BY location_id, valid_from
WINDOW history AS (PARTITION BY location_id ORDER BY valid_from)
