SELECT station_id, resolution, measurement_id, wsi, gh_id, full_name, abbreviation, name, unit,
       count(*) OVER (PARTITION BY station_id, resolution) AS n_entries,
       count(*) OVER (PARTITION BY resolution, measurement_id) AS n_stations
FROM (SELECT DISTINCT * FROM station_measurements)
JOIN weather_stations USING (station_id)
JOIN measurements USING (resolution, measurement_id)
