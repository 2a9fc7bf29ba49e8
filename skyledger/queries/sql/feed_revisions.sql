SELECT wsi, element, ts, file_id, fetched_at, lag(file_id) OVER versions AS previous_file_id,
       lag(value) OVER versions AS old_value, value AS new_value
FROM (SELECT wsi, element, ts, file_id, fetched_at, arg_max(value, pos) AS value FROM feed_floats GROUP BY ALL)
WINDOW versions AS (PARTITION BY wsi, element, ts ORDER BY file_id)
QUALIFY old_value <> new_value
