SELECT field, ts,
       max(value) FILTER (measurement = 'T') AS temperature,
       max(value) FILTER (measurement = 'H') AS humidity,
       max(value) FILTER (measurement = 'P') AS pressure,
       max(value) FILTER (measurement = 'F') AS wind_speed,
       max(value) FILTER (measurement = 'D') AS wind_direction,
       max(value) FILTER (measurement = 'R10') AS rain,
       station_id, full_name, x, y, elevation
FROM points LEFT JOIN field_stations USING (field)
WHERE measurement IN ('T', 'H', 'P', 'F', 'D', 'R10')
GROUP BY ALL
