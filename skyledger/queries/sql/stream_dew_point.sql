WITH pairs AS (
    SELECT field, ts,
           arg_max(value, (file_id, pos)) FILTER (element = 'T') AS temperature,
           arg_max(value, (file_id, pos)) FILTER (element = 'H') AS humidity
    FROM feed_floats
    WHERE field IS NOT NULL
    GROUP BY field, ts
    HAVING temperature BETWEEN -45 AND 60 AND humidity > 0 AND humidity <= 100
)
SELECT field, ts, temperature, humidity, 243.12 * gamma / (17.62 - gamma) AS dew_point
FROM (SELECT *, ln(humidity / 100) + 17.62 * temperature / (243.12 + temperature) AS gamma FROM pairs)
