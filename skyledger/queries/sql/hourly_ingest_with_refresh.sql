WITH refreshes AS (
    SELECT DISTINCT date_trunc('hour', fetched_at) AS since, strftime(fetched_at - INTERVAL 1 MONTH, '%Y%m') AS period
    FROM downloads
    WHERE origin = 'feed' AND day(fetched_at) = 15 AND hour(fetched_at) = 2
), appended AS (
    SELECT upper(wsi) AS wsi, gh_id, since
    FROM insertable_stations JOIN refreshes USING (period)
    WHERE key NOT IN (SELECT lower(strip_accents(rtrim(wsi, ' '))) FROM weather_stations)
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY period, file_id, pos) = 1
)
SELECT measurement, coalesce(reading.field, gh_id) AS field, ts, value, reading.field IS NULL AS new_station
FROM feed_floats reading
LEFT JOIN appended ON appended.wsi = reading.wsi AND since <= fetched_at
WHERE admitted AND coalesce(reading.field, gh_id) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY measurement, coalesce(reading.field, gh_id), ts ORDER BY file_id DESC, pos DESC) = 1
