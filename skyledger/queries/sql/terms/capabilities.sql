-- The capabilities of complete months. other_cells holds the tag and the schedule, compared by value.
SELECT period, file_id, pos, cells[2] ->> '$' AS spelled_wsi, replace(spelled_wsi, ' ', '') AS wsi,
       unnest([tag FOR tag IN ['10M', '1H', 'DLY'] IF list_contains(cells, to_json(tag))]) AS resolution,
       cells[3] ->> '$' AS abbreviation, cells[4] ->> '$' AS name, cells[5] ->> '$' AS unit,
       try_cast(cells[6] AS DOUBLE) AS height,
       [coalesce(try_cast(cell::VARCHAR AS DOUBLE)::VARCHAR, cell::VARCHAR)
        FOR cell IN [cells[1], cells[7]]] AS other_cells
FROM file_rows JOIN snapshot_files USING (origin, file_id)
WHERE part = 'meta2' AND complete AND len(cells) = 7
  AND len([cell FOR cell IN cells[2:5] IF json_type(cell) = 'VARCHAR']) = 4
  AND coalesce(json_type(cells[6]), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
