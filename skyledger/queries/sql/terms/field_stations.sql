-- The station behind each field.
SELECT gh_id AS field, station_id, full_name, x, y, elevation
FROM weather_stations
QUALIFY row_number() OVER (PARTITION BY gh_id ORDER BY station_id) = 1
