SELECT station_id,
       (row_number() OVER (PARTITION BY station_id ORDER BY round(km * 1000), neighbour_id))::INT AS place,
       neighbour_id, round(km * 1000)::BIGINT AS distance_m
FROM station_distances
QUALIFY place <= 5
