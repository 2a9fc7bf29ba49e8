WITH refreshed AS (
    SELECT '202412' AS period
    FROM file_links
    WHERE is_latest AND ends_with(folder_url, '/metadata/12/')
    HAVING bool_and(contains(link, '202412'))
), offered AS (
    SELECT *, lower(strip_accents(wsi)) AS station_key, lower(strip_accents(rtrim(abbreviation, ' '))) AS entry_key
    FROM listed_capabilities JOIN refreshed USING (period)
), old_entries AS (
    SELECT *, lower(strip_accents(rtrim(abbreviation, ' '))) AS entry_key FROM measurements
), missing_entries AS (
    SELECT * FROM offered ANTI JOIN old_entries USING (resolution, entry_key)
    QUALIFY row_number() OVER (PARTITION BY resolution, entry_key ORDER BY abbreviation, name, unit) = 1
), entries AS (
    SELECT * FROM old_entries
    UNION ALL BY NAME
    SELECT resolution, abbreviation, name, unit, entry_key,
           row_number() OVER (PARTITION BY resolution ORDER BY abbreviation)
           + (SELECT coalesce(max(measurement_id), 0) FROM measurements
              WHERE resolution = missing_entries.resolution) AS measurement_id
    FROM missing_entries
), old_stations AS (
    SELECT *, lower(strip_accents(rtrim(wsi, ' '))) AS key FROM weather_stations
), missing_stations AS (
    SELECT * FROM insertable_stations JOIN refreshed USING (period) ANTI JOIN old_stations USING (key)
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY file_id, pos) = 1
), stations AS (
    SELECT * FROM old_stations
    UNION ALL BY NAME
    SELECT wsi, gh_id, full_name, x, y, elevation, key,
           row_number() OVER (ORDER BY file_id, pos)
           + (SELECT coalesce(max(station_id), 0) FROM weather_stations) AS station_id
    FROM missing_stations
), links AS (
    SELECT station_id, resolution, measurement_id, false AS new_link FROM station_measurements
    UNION ALL
    SELECT min(station_id), resolution, min(measurement_id), true
    FROM offered JOIN entries USING (resolution, entry_key) JOIN stations ON key = station_key
    GROUP BY station_key, resolution, entry_key
)
SELECT station_id, resolution, measurement_id, wsi, gh_id, full_name, x, y, elevation, abbreviation, name, unit,
       bool_and(new_link) AS new_link
FROM links LEFT JOIN stations USING (station_id) LEFT JOIN entries USING (resolution, measurement_id)
GROUP BY ALL
