-- The rows of well-named data files, typed, with the reason if one is not a reading.
SELECT origin, file_id, pos, fetched_at, kind, spelled_wsi, wsi, stamp, target_hour, station_id, field,
       CASE WHEN json_type(cells[2]) = 'VARCHAR' THEN cells[2] ->> '$' END AS element,
       CASE WHEN regexp_full_match(cells[-4] ->> '$', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
            THEN try_strptime(cells[-4] ->> '$', '%Y-%m-%dT%H:%M:%SZ') END AS ts,
       CASE WHEN regexp_full_match(cells[-3]::VARCHAR, '-?\d+') THEN 'integer'
            WHEN json_type(cells[-3]) = 'DOUBLE' THEN 'float'
            WHEN json_type(cells[-3]) = 'VARCHAR' THEN 'string'
            WHEN coalesce(json_type(cells[-3]), 'NULL') = 'NULL' THEN 'null'
            ELSE 'other' END AS value_type,
       CASE WHEN value_type IN ('float', 'integer') THEN cells[-3]::DOUBLE END AS value,
       CASE WHEN json_type(cells[-1]) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'BOOLEAN')
            THEN cells[-1]::DOUBLE END AS quality,
       CASE WHEN coalesce(len(cells), 0) < 6 THEN 'bad_shape'
            WHEN coalesce(element, '') = '' THEN 'bad_element'
            WHEN ts IS NULL THEN 'bad_time' END AS reason
FROM file_rows JOIN data_files USING (origin, file_id)
WHERE kind IS NOT NULL
