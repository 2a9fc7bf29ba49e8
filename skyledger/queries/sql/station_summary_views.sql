WITH labels AS (
    SELECT *, name || ' [' || unit || ']' AS label
    FROM station_measurements JOIN measurements USING (resolution, measurement_id)
    WHERE resolution IN ('10M', '1H', 'DLY')
    QUALIFY row_number() OVER (
        PARTITION BY station_id, resolution, lower(strip_accents(label)) ORDER BY measurement_id) = 1
)
SELECT resolution, station_id, wsi, gh_id, full_name, x, y, elevation,
       string_agg(label, ', ' ORDER BY lower(strip_accents(rtrim(name, ' '))), unit, measurement_id)
           AS measurement_list
FROM labels JOIN weather_stations USING (station_id)
GROUP BY ALL
