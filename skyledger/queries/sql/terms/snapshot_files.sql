-- The readable station and capability files, and whether their month has both.
SELECT origin, file_id, file_name[1:5] AS part, file_name[7:12] AS period,
       count(DISTINCT file_name) OVER (PARTITION BY file_name[7:12]) = 2 AS complete
FROM downloads
WHERE origin = 'metadata' AND readable AND regexp_full_match(file_name, 'meta[12]-\d{6}\.json')
