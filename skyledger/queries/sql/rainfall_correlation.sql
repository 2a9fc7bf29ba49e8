WITH pairs AS (
    SELECT a.field AS field_a, b.field AS field_b, floor(km * 1000 + 0.5)::BIGINT AS distance_m
    FROM station_distances distance
    JOIN field_stations a ON a.station_id = distance.station_id
    JOIN field_stations b ON b.station_id = distance.neighbour_id
    WHERE a.field < b.field AND distance_m <= 50000
)
SELECT field_a, field_b, distance_m, count(*) AS n_days, sum(a.rain_mm) AS total_a_mm, sum(b.rain_mm) AS total_b_mm,
       CASE WHEN min(a.rain_mm) < max(a.rain_mm) AND min(b.rain_mm) < max(b.rain_mm)
            THEN corr(a.rain_mm, b.rain_mm) END AS correlation
FROM pairs
JOIN daily_rain a ON a.field = field_a
JOIN daily_rain b ON b.field = field_b AND b.utc_day = a.utc_day
GROUP BY field_a, field_b, distance_m
HAVING count(*) >= 30
