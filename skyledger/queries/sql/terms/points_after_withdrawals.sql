WITH restated AS (
    SELECT measurement, field, ts, value
    FROM restated_readings
    WHERE stamp = '202412' AND field IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY measurement, field, ts ORDER BY kind = 'dly' DESC, file_id DESC, pos DESC) = 1
)
SELECT *
FROM (SELECT * FROM restated
      UNION ALL
      SELECT * FROM points ANTI JOIN restated USING (measurement, field, ts) WHERE strftime(ts, '%Y%m') <> '202412')
WHERE strftime(ts, '%Y%m') <> '202411'
