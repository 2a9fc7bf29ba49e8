-- The floats of ten-minute feed files, and whether their file's run admits them.
SELECT *, element AS measurement,
       stamp = strftime(target_hour, '%Y%m%d')
           AND ts BETWEEN target_hour AND target_hour + INTERVAL 50 MINUTE AS admitted
FROM data_rows
WHERE origin = 'feed' AND kind = '10m' AND reason IS NULL AND value_type = 'float'
