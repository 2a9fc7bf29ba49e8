-- The links of a catalog built from scratch, each with its station and entry.
WITH entries AS (
    SELECT *, lower(strip_accents(rtrim(abbreviation, ' '))) AS key,
           row_number() OVER (
               PARTITION BY resolution ORDER BY abbreviation, name, unit, height NULLS FIRST) AS measurement_id
    FROM (SELECT DISTINCT resolution, abbreviation, name, unit, height FROM listed_capabilities)
), measured AS (
    SELECT DISTINCT wsi, resolution, lower(strip_accents(rtrim(abbreviation, ' '))) AS key FROM listed_capabilities
)
SELECT station_id, resolution, measurement_id, wsi, gh_id, full_name, x, y, elevation, abbreviation, name, unit
FROM measured JOIN built_stations USING (wsi) JOIN entries USING (resolution, key)
QUALIFY row_number() OVER (PARTITION BY station_id, resolution, key ORDER BY measurement_id) = 1
