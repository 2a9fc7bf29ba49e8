WITH loaded AS (
    SELECT measurement, field, ts, arg_max(value, (file_id, pos)) AS value
    FROM checked_readings
    WHERE kind = '10m' AND field IS NOT NULL
    GROUP BY ALL
), merged AS (
    SELECT measurement, field, ts, coalesce(loaded.value, points.value) AS value, points.value AS old_value
    FROM points FULL JOIN loaded USING (measurement, field, ts)
)
SELECT measurement, field, ts::DATE AS utc_day, count(*) AS n_points,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       bool_or(value IS DISTINCT FROM old_value) AS changed
FROM merged
GROUP BY ALL
