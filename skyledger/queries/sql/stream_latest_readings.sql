SELECT wsi, element, ts, value, fetched_at
FROM feed_floats
WHERE ts <= fetched_at
QUALIFY row_number() OVER (PARTITION BY wsi, element ORDER BY ts DESC, file_id DESC, pos DESC) = 1
