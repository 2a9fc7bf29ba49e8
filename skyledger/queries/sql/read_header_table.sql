SELECT file_id, pos, column_name,
       CASE coalesce(json_type(cell), 'NULL')
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'ARRAY' THEN 'nested' WHEN 'OBJECT' THEN 'nested' ELSE 'number' END AS cell_type,
       CASE WHEN cell_type IN ('string', 'boolean') THEN cell ->> '$' END AS text_value,
       CASE WHEN cell_type = 'number' THEN cell::DOUBLE END AS number_value
FROM header_cells
