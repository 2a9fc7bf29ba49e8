-- The great-circle distance between any two stations.
SELECT a.station_id, b.station_id AS neighbour_id,
       2 * 6371 * asin(sqrt(least(1, greatest(0,
           pow(sin(radians(b.y - a.y) / 2), 2)
           + cos(radians(a.y)) * cos(radians(b.y)) * pow(sin(radians(b.x - a.x) / 2), 2))))) AS km
FROM weather_stations a
JOIN weather_stations b ON a.station_id <> b.station_id
