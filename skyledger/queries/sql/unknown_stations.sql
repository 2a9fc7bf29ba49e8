SELECT wsi, count(*) FILTER (origin = 'archive') AS n_archive_files,
       count(*) FILTER (origin = 'feed') AS n_feed_files, min(fetched_at) AS first_fetched,
       (SELECT max(period) FROM station_rows listed WHERE upper(listed.wsi) = file.wsi) AS last_listed_in
FROM data_files file
WHERE kind IS NOT NULL AND station_id IS NULL
GROUP BY wsi
