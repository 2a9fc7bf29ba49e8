WITH loaded AS (
    SELECT measurement, field, ts, arg_max(value, (file_id, pos)) AS value
    FROM feed_floats
    WHERE admitted AND field IS NOT NULL
    GROUP BY ALL
)
SELECT measurement, field, ts, coalesce(loaded.value, points.value) AS value
FROM points FULL JOIN loaded USING (measurement, field, ts)
