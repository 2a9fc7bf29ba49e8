-- The station rows that a refresh may insert, with their catalog key.
SELECT *, lower(strip_accents(wsi)) AS key
FROM listed_stations SEMI JOIN listed_capabilities USING (period, wsi)
WHERE COLUMNS(['gh_id', 'full_name', 'x', 'y', 'elevation']) IS NOT NULL
