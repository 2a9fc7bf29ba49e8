WITH measured AS (
    SELECT DISTINCT wsi, resolution, struct_pack(abbreviation, name, unit, height) AS descriptor,
           dense_rank() OVER (ORDER BY abbreviation, name, unit, height NULLS FIRST) AS place
    FROM listed_capabilities
), lists AS (
    SELECT wsi,
           list(descriptor ORDER BY place) FILTER (resolution = '10M') AS measurements_10m,
           list(descriptor ORDER BY place) FILTER (resolution = '1H') AS measurements_1h,
           list(descriptor ORDER BY place) FILTER (resolution = 'DLY') AS measurements_dly
    FROM measured
    GROUP BY ALL
)
SELECT wsi, gh_id, full_name, x, y, elevation, measurements_10m, measurements_1h, measurements_dly
FROM merged_stations LEFT JOIN lists USING (wsi)
