SELECT folder_url, url, file_name, fetched_at AS listed_at
FROM file_links
WHERE is_latest AND file_name NOT IN (SELECT file_name FROM downloads WHERE body IS NOT NULL)
