SELECT own.field, own.ts, own.value,
       median(other.value + 0.0065 * (other.elevation - own.elevation)) AS expected, count(*) AS n_neighbours
FROM hourly_temperatures own
JOIN station_distances USING (station_id)
JOIN hourly_temperatures other ON other.station_id = neighbour_id AND other.ts = own.ts
WHERE km <= 30
GROUP BY own.field, own.ts, own.value
HAVING n_neighbours >= 3 AND round(abs(own.value - expected), 6) > 5
