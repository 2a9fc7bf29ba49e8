WITH kept AS (
    SELECT *, struct_pack(abbreviation, name, unit, height) AS descriptor
    FROM capabilities
    QUALIFY row_number() OVER (
        PARTITION BY period, wsi, resolution, descriptor, other_cells ORDER BY file_id, pos) = 1
), lists AS (
    SELECT period, wsi,
           list(descriptor ORDER BY file_id, pos) FILTER (resolution = '10M') AS measurements_10m,
           list(descriptor ORDER BY file_id, pos) FILTER (resolution = '1H') AS measurements_1h,
           list(descriptor ORDER BY file_id, pos) FILTER (resolution = 'DLY') AS measurements_dly
    FROM kept
    GROUP BY ALL
)
SELECT period, wsi, gh_id, full_name, x, y, elevation, measurements_10m, measurements_1h, measurements_dly
FROM listed_stations LEFT JOIN lists USING (period, wsi)
