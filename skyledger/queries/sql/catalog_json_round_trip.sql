SELECT DISTINCT wsi, resolution, abbreviation, name, unit, gh_id, full_name, x, y, elevation
FROM station_measurements
JOIN weather_stations USING (station_id)
JOIN measurements USING (resolution, measurement_id)
WHERE station_id IN (SELECT min(station_id) FROM weather_stations GROUP BY wsi)
