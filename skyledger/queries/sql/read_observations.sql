SELECT file_id, pos, kind, spelled_wsi AS wsi, stamp AS period, element, ts, value,
       value_type = 'float' AS value_is_float, quality
FROM data_rows
WHERE origin = 'archive' AND reason IS NULL
