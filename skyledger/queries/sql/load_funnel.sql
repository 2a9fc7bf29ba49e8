WITH classified AS (
    SELECT *, CASE WHEN reason IS NOT NULL THEN 'malformed'
                   WHEN field IS NULL THEN 'unknown_station'
                   WHEN value_type <> 'float' THEN 'not_float'
                   WHEN quality IS DISTINCT FROM 0 THEN 'bad_quality'
                   ELSE 'eligible' END AS outcome
    FROM data_rows
    WHERE origin = 'archive' AND kind = '10m'
), ranked AS (
    SELECT file_id, outcome,
           row_number() OVER (PARTITION BY outcome, element, field, ts ORDER BY file_id DESC, pos DESC) AS rank
    FROM classified
)
SELECT file_id, file_name, count(outcome) AS n_rows,
       count(*) FILTER (outcome = 'malformed') AS n_malformed,
       count(*) FILTER (outcome = 'unknown_station') AS n_unknown_station,
       count(*) FILTER (outcome = 'not_float') AS n_not_float,
       count(*) FILTER (outcome = 'bad_quality') AS n_bad_quality,
       count(*) FILTER (outcome = 'eligible' AND rank > 1) AS n_superseded,
       count(*) FILTER (outcome = 'eligible' AND rank = 1) AS n_loaded
FROM data_files LEFT JOIN ranked USING (file_id)
WHERE origin = 'archive' AND kind = '10m' AND readable
GROUP BY file_id, file_name
