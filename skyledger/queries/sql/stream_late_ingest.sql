WITH loaded AS (
    SELECT measurement, field, ts, arg_max(value, (file_id, pos)) AS value, max(file_id) AS file_id
    FROM feed_floats
    WHERE field IS NOT NULL
    GROUP BY ALL
)
SELECT measurement, field, ts, coalesce(loaded.value, points.value) AS value, file_id
FROM points FULL JOIN loaded USING (measurement, field, ts)
