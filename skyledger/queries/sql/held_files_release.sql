WITH appended AS (
    SELECT wsi, gh_id, file_id, pos
    FROM insertable_stations
    WHERE period = '202412' AND key NOT IN (SELECT lower(strip_accents(rtrim(wsi, ' '))) FROM weather_stations)
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY file_id, pos) = 1
), released AS (
    SELECT measurement, gh_id AS field, ts, value, reading.file_id, appended.wsi
    FROM restated_readings reading
    JOIN appended ON upper(appended.wsi) = reading.wsi
    WHERE reading.field IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY measurement, gh_id, ts ORDER BY kind = 'dly' DESC, reading.file_id DESC, reading.pos DESC) = 1
)
SELECT released.*, points.value IS NOT NULL AS replaced
FROM released LEFT JOIN points USING (measurement, field, ts)
