SELECT measurement, field, ts, value, period AS snapshot_period, wsi, full_name, x, y, elevation
FROM points
LEFT JOIN listed_stations ON gh_id = field AND period <= strftime(ts, '%Y%m')
QUALIFY row_number() OVER (PARTITION BY measurement, field, ts ORDER BY period DESC, file_id, pos) = 1
