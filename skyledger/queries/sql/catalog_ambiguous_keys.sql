SELECT *, min(row_id) OVER alike AS winner_id, count(*) OVER alike AS n_rows
FROM (SELECT 'wsi' AS key_kind, station_id AS row_id, wsi AS spelling FROM weather_stations
      UNION ALL SELECT 'gh_id', station_id, gh_id FROM weather_stations
      UNION ALL SELECT 'abbreviation_' || resolution, measurement_id, abbreviation FROM measurements)
WINDOW alike AS (PARTITION BY key_kind, lower(strip_accents(rtrim(spelling, ' '))))
QUALIFY n_rows > 1
