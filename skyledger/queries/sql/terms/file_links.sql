-- The distinct file links of each listing.
SELECT DISTINCT folder_url, fetched_at, is_latest, link, folder_url || link AS url,
       string_split(link, '/')[-1] AS file_name
FROM (SELECT folder_url, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
             unnest(regexp_extract_all(html, 'href="([^"]*)"', 1)) AS link
      FROM folder_listings WHERE status = 200)
JOIN listings USING (folder_url, fetched_at)
WHERE contains(link, '.json')
