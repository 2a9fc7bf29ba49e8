WITH nodes AS (
    SELECT field, grid_x::INT AS grid_x, grid_y::INT AS grid_y,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(grid_y / 10 - y) / 2), 2)
               + cos(radians(y)) * cos(radians(grid_y / 10)) * pow(sin(radians(grid_x / 10 - x) / 2), 2)))) AS km
    FROM (SELECT *, unnest(range(-1800, 1800)) AS grid_x
          FROM (SELECT field, x, y, round(y * 10)::INT + unnest(range(-3, 4)) AS grid_y FROM field_stations))
    WHERE abs(grid_y) <= 900 AND km <= 20
)
SELECT utc_day, grid_x, grid_y, weighted_avg(rain_mm, 1 / pow(greatest(km, 0.1), 2)) AS rain_mm,
       count(*) AS n_fields
FROM daily_rain JOIN nodes USING (field)
GROUP BY utc_day, grid_x, grid_y
