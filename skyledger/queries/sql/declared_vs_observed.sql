WITH declared AS (
    SELECT abbreviation AS measurement, gh_id AS field, count(DISTINCT station_id) AS stations
    FROM station_measurements
    JOIN weather_stations USING (station_id)
    JOIN measurements USING (resolution, measurement_id)
    WHERE resolution = '10M' OR (resolution = 'DLY' AND abbreviation = 'SRA')
    GROUP BY ALL
), observed AS (
    SELECT measurement, field, count(*) AS stored, max(ts) AS last_ts FROM points GROUP BY ALL
)
SELECT measurement, field,
       CASE WHEN stored IS NULL THEN 'declared_only' WHEN stations IS NULL THEN 'observed_only'
            ELSE 'both' END AS state,
       coalesce(stations, 0) AS n_stations, coalesce(stored, 0) AS n_points, last_ts
FROM declared FULL JOIN observed USING (measurement, field)
