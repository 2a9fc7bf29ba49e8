SELECT measurement, field, ts, count(*) AS n_readings, min(value) AS min_value, max(value) AS max_value,
       arg_max(value, (kind = 'dly', file_id, pos)) AS kept_value,
       CASE WHEN count(DISTINCT station_id) > 1 THEN 'stations'
            WHEN count(DISTINCT kind) > 1 THEN 'kinds'
            WHEN count(DISTINCT file_id) > 1 THEN 'files'
            ELSE 'rows' END AS cause
FROM restated_readings
WHERE field IS NOT NULL
GROUP BY measurement, field, ts
HAVING min(value) <> max(value)
