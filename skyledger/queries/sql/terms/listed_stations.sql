-- Each WSI's first station row in each complete month.
SELECT * FROM station_rows
WHERE complete
QUALIFY row_number() OVER (PARTITION BY period, wsi ORDER BY file_id, pos) = 1
