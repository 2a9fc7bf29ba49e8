WITH due AS (
    SELECT DISTINCT fetched_at AS since, strftime(fetched_at - INTERVAL 1 MONTH, '%Y%m') AS period
    FROM downloads
    WHERE origin = 'feed' AND day(fetched_at) = 15 AND hour(fetched_at) = 2
), seen AS (
    SELECT since, period, folder_url, max(fetched_at) AS fetched_at
    FROM due JOIN listings ON ends_with(folder_url, '/metadata/' || period[5:] || '/') AND fetched_at <= since
    GROUP BY ALL
), refreshes AS (
    SELECT since, period
    FROM seen JOIN file_links USING (folder_url, fetched_at)
    GROUP BY since, period
    HAVING bool_and(contains(link, period))
), appended AS (
    SELECT upper(wsi) AS wsi, gh_id, since
    FROM insertable_stations JOIN refreshes USING (period)
    WHERE key NOT IN (SELECT lower(strip_accents(rtrim(wsi, ' '))) FROM weather_stations)
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY since, file_id, pos) = 1
), stored AS (
    SELECT measurement, field, ts FROM points
    UNION
    SELECT measurement, coalesce(reading.field, gh_id), ts
    FROM feed_floats reading
    LEFT JOIN appended ON appended.wsi = reading.wsi AND since <= fetched_at
    WHERE admitted AND coalesce(reading.field, gh_id) IS NOT NULL
)
SELECT field, count(*) - count(ts) AS n_stations, count(DISTINCT measurement) AS n_series, count(ts) AS n_points,
       max(ts) AS last_ts
FROM (SELECT * FROM stored
      UNION ALL BY NAME SELECT gh_id AS field FROM weather_stations
      UNION ALL BY NAME SELECT gh_id AS field FROM appended)
GROUP BY field
