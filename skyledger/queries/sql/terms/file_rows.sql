-- The rows of every readable download. cells is null unless the row is an array.
SELECT origin, file_id, pos,
       CASE WHEN json_type(item) = 'ARRAY' THEN json_extract(item, '$[*]') END AS cells
FROM (SELECT origin, file_id, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS item
      FROM (SELECT origin, file_id, json_extract(document, '$.data.data.values[*]') AS items
            FROM downloads WHERE readable))
