WITH RECURSIVE holdings AS (
    SELECT DISTINCT wsi, gh_id FROM station_rows
), reach AS (
    SELECT wsi, wsi AS relative FROM holdings
    UNION
    SELECT reach.wsi, next_holder.wsi
    FROM reach
    JOIN holdings holder ON holder.wsi = reach.relative
    JOIN holdings next_holder ON next_holder.gh_id = holder.gh_id
), members AS (
    SELECT wsi, min(relative) AS lineage FROM reach GROUP BY wsi
)
SELECT wsi, lineage, n_stations, n_gh_ids
FROM members
JOIN (SELECT lineage, count(DISTINCT wsi) AS n_stations, count(DISTINCT gh_id) AS n_gh_ids
      FROM members JOIN holdings USING (wsi) GROUP BY lineage) USING (lineage)
