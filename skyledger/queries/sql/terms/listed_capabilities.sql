-- The capabilities whose station is listed in the same month.
SELECT * FROM capabilities SEMI JOIN listed_stations USING (period, wsi)
