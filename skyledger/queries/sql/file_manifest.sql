SELECT folder_url, url, file_name,
       nullif(parts.kind, '') AS kind, nullif(parts.wsi, '') AS wsi, nullif(parts.stamp, '') AS stamp,
       min(fetched_at) AS first_listed, max(fetched_at) AS last_listed, count(*) AS n_listings,
       bool_or(is_latest) AS still_listed
FROM (SELECT *, regexp_extract(file_name, '(?s)^(10m|1h|dly)-(.+)-(\d{6}|\d{8})\.json$',
                               ['kind', 'wsi', 'stamp']) AS parts
      FROM file_links)
GROUP BY folder_url, url, file_name, parts
