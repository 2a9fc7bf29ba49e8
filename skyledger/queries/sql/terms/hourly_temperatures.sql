-- Temperatures on the hour from working sensors, with their station.
SELECT field, ts, value, station_id, x, y, elevation
FROM points JOIN field_stations USING (field)
WHERE measurement = 'T' AND value <> -999 AND ts = date_trunc('hour', ts)
