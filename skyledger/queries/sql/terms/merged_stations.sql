-- Each WSI with every attribute as last given, and where it first appeared.
SELECT wsi, min((period, file_id, pos)) AS first_seen,
       arg_max_null(gh_id, period) FILTER ('GH_ID' IN present) AS gh_id,
       arg_max_null(full_name, period) FILTER ('FULL_NAME' IN present) AS full_name,
       arg_max_null(x, period) FILTER ('GEOGR1' IN present) AS x,
       arg_max_null(y, period) FILTER ('GEOGR2' IN present) AS y,
       arg_max_null(elevation, period) FILTER ('ELEVATION' IN present) AS elevation
FROM listed_stations
GROUP BY wsi
