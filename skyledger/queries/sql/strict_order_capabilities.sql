WITH kept AS (
    SELECT period, resolution, spelled_wsi AS wsi, abbreviation, name, unit, height, file_id, pos,
           EXISTS (SELECT 1 FROM listed_stations station
                   WHERE station.period = capability.period AND station.wsi = capability.spelled_wsi) AS listed
    FROM capabilities capability
    QUALIFY row_number() OVER (
        PARTITION BY period, resolution, spelled_wsi, abbreviation, name, unit, height, other_cells
        ORDER BY file_id, pos) = 1
), scanned AS (
    SELECT *, wsi IS DISTINCT FROM lag(wsi) OVER scan AS opens
    FROM kept
    WINDOW scan AS (PARTITION BY period, resolution ORDER BY file_id, pos)
    QUALIFY bool_and(listed) OVER scan
), runs AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY period, resolution ORDER BY file_id, pos) AS run FROM scanned
)
SELECT period, resolution, wsi,
       row_number() OVER (PARTITION BY period, resolution, run ORDER BY file_id, pos) AS place,
       abbreviation, name, unit, height
FROM runs
QUALIFY run = max(run) OVER (PARTITION BY period, resolution, wsi)
