SELECT ts, floor(x)::BIGINT AS cell_x, floor(y)::BIGINT AS cell_y, count(*) AS n_fields,
       regr_slope(value, elevation) * 1000 AS lapse_per_km, regr_intercept(value, elevation) AS sea_level_value
FROM hourly_temperatures
GROUP BY ts, cell_x, cell_y
HAVING n_fields >= 3 AND max(elevation) - min(elevation) >= 50
