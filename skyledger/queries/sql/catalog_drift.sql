WITH latest AS (
    SELECT *, lower(strip_accents(wsi)) AS key
    FROM station_rows
    WHERE period = (SELECT max(period) FROM complete_periods)
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY file_id, pos) = 1
)
SELECT station_id, station.wsi, if(key IS NULL, 'unlisted', 'changed') AS state,
       CASE WHEN key IS NOT NULL THEN concat_ws(',',
           if('GH_ID' IN present AND latest.gh_id IS DISTINCT FROM station.gh_id, 'gh_id', NULL),
           if('FULL_NAME' IN present AND latest.full_name IS DISTINCT FROM station.full_name, 'full_name', NULL),
           if('GEOGR1' IN present AND latest.x IS DISTINCT FROM station.x, 'x', NULL),
           if('GEOGR2' IN present AND latest.y IS DISTINCT FROM station.y, 'y', NULL),
           if('ELEVATION' IN present AND latest.elevation IS DISTINCT FROM station.elevation, 'elevation', NULL))
       END AS changed_attributes
FROM weather_stations station
LEFT JOIN latest ON key = lower(strip_accents(rtrim(station.wsi, ' ')))
WHERE changed_attributes IS DISTINCT FROM '' AND EXISTS (SELECT 1 FROM complete_periods)
