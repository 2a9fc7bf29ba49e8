SELECT folder_url, fetched_at, period, count(link) AS n_links,
       count(link) FILTER (NOT contains(link, period)) AS n_stale, has_failed_page,
       n_links > 0 AND n_stale = 0 AS ready
FROM (SELECT *, strftime(date_trunc('month', fetched_at) - INTERVAL 1 DAY, '%Y%m') AS period FROM listings)
LEFT JOIN file_links USING (folder_url, fetched_at)
WHERE regexp_matches(folder_url, '/\d\d/$')
GROUP BY folder_url, fetched_at, period, has_failed_page
