WITH checked AS (
    SELECT measurement, field, ts, arg_max(value, (file_id, pos)) AS value
    FROM checked_readings
    WHERE kind = '10m' AND stamp = '202412' AND field IS NOT NULL
    GROUP BY ALL
)
SELECT measurement, field,
       count(*) FILTER (points.value = checked.value) AS n_confirmed,
       count(*) FILTER (points.value <> checked.value) AS n_revised,
       count(*) FILTER (checked.value IS NULL) AS n_withdrawn,
       count(*) FILTER (points.value IS NULL) AS n_added,
       nullif(max(abs(points.value - checked.value)), 0) AS max_change
FROM points FULL JOIN checked USING (measurement, field, ts)
WHERE measurement <> 'SRA' AND strftime(ts, '%Y%m') = '202412'
GROUP BY ALL
