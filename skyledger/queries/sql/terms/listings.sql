-- Each look at a folder.
SELECT folder_url, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
       bool_or(status IS DISTINCT FROM 200) AS has_failed_page,
       rank() OVER (PARTITION BY folder_url ORDER BY folder_listings.fetched_at DESC) = 1 AS is_latest
FROM folder_listings
GROUP BY folder_url, folder_listings.fetched_at
