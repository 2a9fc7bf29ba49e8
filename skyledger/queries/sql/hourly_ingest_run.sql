SELECT measurement, field, ts, arg_max(value, (file_id, pos)) AS value, epoch_ns(ts) AS time_ns
FROM feed_floats
WHERE admitted AND field IS NOT NULL
  AND fetched_at = (SELECT max(fetched_at) FROM downloads WHERE origin = 'feed')
  AND file_id IN (SELECT file_id FROM data_files JOIN file_links USING (file_name, fetched_at)
                  WHERE origin = 'feed' AND ends_with(folder_url, '/now/'))
GROUP BY measurement, field, ts
