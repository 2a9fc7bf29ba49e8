-- The cells of metadata rows under their header names.
SELECT file_id, pos, column_name, cell
FROM (SELECT file_id, pos, unnest(names) AS column_name, unnest(cells) AS cell,
             generate_subscripts(names, 1) AS place, len(cells) AS width
      FROM file_rows
      JOIN (SELECT origin, file_id, string_split(document ->> '$.data.data.header', ',') AS names
            FROM downloads
            WHERE origin = 'metadata' AND json_type(document, '$.data.data.header') = 'VARCHAR')
      USING (origin, file_id))
WHERE place <= width
QUALIFY row_number() OVER (PARTITION BY file_id, pos, column_name ORDER BY place DESC) = 1
