WITH RECURSIVE wet AS (
    SELECT utc_day, field, rain_mm, station_id FROM daily_rain JOIN field_stations USING (field) WHERE rain_mm >= 10
), touching AS (
    SELECT own.utc_day, own.field, other.field AS other_field
    FROM wet own
    JOIN station_distances USING (station_id)
    JOIN wet other ON other.station_id = neighbour_id AND other.utc_day = own.utc_day
    WHERE km <= 20
), reach AS (
    SELECT utc_day, field, field AS source FROM wet
    UNION
    SELECT utc_day, other_field, source FROM reach JOIN touching USING (utc_day, field) WHERE source < other_field
)
SELECT utc_day, field, rain_mm, area, count(*) OVER same_area AS n_fields, max(rain_mm) OVER same_area AS area_max_mm
FROM wet JOIN (SELECT utc_day, field, min(source) AS area FROM reach GROUP BY ALL) USING (utc_day, field)
WINDOW same_area AS (PARTITION BY utc_day, area)
