-- Archive and feed files with the parts of their name and their catalog station.
SELECT file.*, station.station_id, station.field
FROM (SELECT origin, file_id, fetched_at, file_name, readable,
             regexp_extract(file_name, '(?s)^(10m|1h|dly)-(.+)-(\d+)\.json$', ['kind', 'wsi', 'stamp']) AS parts,
             CASE WHEN length(parts['stamp']) = if(origin = 'feed', 8, 6) THEN parts['kind'] END AS kind,
             parts['wsi'] AS spelled_wsi, upper(rtrim(parts['wsi'], ' ')) AS wsi, parts['stamp'] AS stamp,
             date_trunc('hour', fetched_at) - INTERVAL 1 HOUR AS target_hour
      FROM downloads WHERE origin <> 'metadata') file
LEFT JOIN (SELECT upper(rtrim(wsi, ' ')) AS wsi, min(station_id) AS station_id, arg_min(gh_id, station_id) AS field
           FROM weather_stations GROUP BY 1) station USING (wsi)
