-- Every download once, with its body as JSON if that is valid.
SELECT origin, file_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at, file_name, body,
       CASE WHEN json_valid(body) THEN body END::JSON AS document,
       coalesce(json_type(document, '$.data.data.values') = 'ARRAY', false) AS readable
FROM (SELECT 'archive' AS origin, * FROM archive_files
      UNION ALL BY NAME SELECT DISTINCT 'feed' AS origin, * FROM feed_files
      UNION ALL BY NAME SELECT 'metadata' AS origin, * FROM metadata_files)
