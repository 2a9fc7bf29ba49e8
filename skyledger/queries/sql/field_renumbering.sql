WITH latest AS (
    SELECT lower(strip_accents(wsi)) AS key, gh_id AS new_field
    FROM station_rows
    WHERE period = (SELECT max(period) FROM complete_periods)
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY file_id, pos) = 1
), moves AS (
    SELECT field, new_field
    FROM field_stations
    JOIN weather_stations USING (station_id)
    JOIN latest ON key = lower(strip_accents(rtrim(wsi, ' ')))
)
SELECT measurement, coalesce(new_field, points.field) AS field, ts, value, points.field AS old_field
FROM points LEFT JOIN moves USING (field)
QUALIFY row_number() OVER (
    PARTITION BY measurement, coalesce(new_field, points.field), ts
    ORDER BY coalesce(new_field, points.field) <> points.field, points.field) = 1
