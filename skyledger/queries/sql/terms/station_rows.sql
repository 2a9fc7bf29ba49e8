-- Every station row. present lists the header names that it has a cell for.
SELECT period, complete, file_id, pos, replace(cells[1] ->> '$', ' ', '') AS wsi,
       gh_id, full_name, x, y, elevation, coalesce(present, []) AS present
FROM file_rows
JOIN snapshot_files USING (origin, file_id)
LEFT JOIN (SELECT file_id, pos, list(column_name) AS present,
                  max(text) FILTER (column_name = 'GH_ID') AS gh_id,
                  max(text) FILTER (column_name = 'FULL_NAME') AS full_name,
                  max(number) FILTER (column_name = 'GEOGR1') AS x,
                  max(number) FILTER (column_name = 'GEOGR2') AS y,
                  max(number) FILTER (column_name = 'ELEVATION') AS elevation
           FROM (SELECT *, CASE WHEN json_type(cell) = 'VARCHAR' THEN cell ->> '$' END AS text,
                        CASE WHEN json_type(cell) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                             THEN cell::DOUBLE END AS number
                 FROM header_cells)
           GROUP BY ALL) USING (file_id, pos)
WHERE part = 'meta1' AND json_type(cells[1]) = 'VARCHAR'
