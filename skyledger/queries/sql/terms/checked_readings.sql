-- The good floats of the archive.
SELECT *, element AS measurement
FROM data_rows
WHERE origin = 'archive' AND reason IS NULL AND value_type = 'float' AND quality = 0
