SELECT wsi, element, date_trunc('hour', ts) AS hour_start, count(*) AS n_readings,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM (SELECT wsi, element, ts, arg_max(value, (file_id, pos)) AS value FROM feed_floats GROUP BY ALL)
GROUP BY ALL
