WITH loaded AS (
    SELECT measurement, field, ts, arg_max(value, (file_id, pos)) AS value
    FROM checked_readings
    WHERE kind = 'dly' AND element = 'SRA' AND field IS NOT NULL
    GROUP BY ALL
)
SELECT measurement, field, ts, coalesce(loaded.value, points.value) AS value,
       CASE WHEN points.value IS NULL THEN 'inserted'
            WHEN loaded.value <> points.value THEN 'updated'
            ELSE 'kept' END AS outcome
FROM points FULL JOIN loaded USING (measurement, field, ts)
WHERE measurement = 'SRA'
