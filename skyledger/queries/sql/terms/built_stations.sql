-- The stations of a catalog built from scratch.
SELECT row_number() OVER (ORDER BY first_seen) AS station_id, wsi, gh_id, full_name, x, y, elevation
FROM merged_stations SEMI JOIN listed_capabilities USING (wsi)
WHERE COLUMNS(['gh_id', 'full_name', 'x', 'y', 'elevation']) IS NOT NULL
