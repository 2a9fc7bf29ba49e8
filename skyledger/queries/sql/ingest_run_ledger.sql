WITH runs AS (
    SELECT fetched_at, count(*) FILTER (is_read) AS n_files, count(*) FILTER (is_read AND NOT readable) AS n_damaged,
           count(*) FILTER (is_read AND readable AND field IS NULL) AS n_unknown
    FROM (SELECT *, kind = '10m' AND stamp = strftime(target_hour, '%Y%m%d') AS is_read FROM data_files)
    WHERE origin = 'feed'
    GROUP BY fetched_at
), judged AS (
    SELECT *, CASE WHEN reason IS NOT NULL THEN 'malformed'
                   WHEN value_type = 'float' AND ts BETWEEN target_hour AND target_hour + INTERVAL 50 MINUTE
                   THEN 'admitted' ELSE 'skipped' END AS fate
    FROM data_rows
    WHERE origin = 'feed' AND kind = '10m' AND stamp = strftime(target_hour, '%Y%m%d') AND field IS NOT NULL
), written AS (
    SELECT fetched_at, element AS measurement, field, ts, value
    FROM judged
    WHERE fate = 'admitted'
    QUALIFY row_number() OVER (PARTITION BY fetched_at, element, field, ts ORDER BY file_id DESC, pos DESC) = 1
), compared AS (
    SELECT fetched_at, written.value,
           coalesce(lag(written.value) OVER (PARTITION BY measurement, field, ts ORDER BY fetched_at), points.value)
               AS found
    FROM written LEFT JOIN points USING (measurement, field, ts)
), fates AS (
    SELECT fetched_at, fate FROM judged
    UNION ALL
    SELECT fetched_at, CASE WHEN found IS NULL THEN 'inserted' WHEN found = value THEN 'unchanged' ELSE 'updated' END
    FROM compared
)
SELECT fetched_at AS run_at, n_files, n_damaged, n_unknown,
       count(*) FILTER (fate = 'malformed') AS n_malformed, count(*) FILTER (fate = 'admitted') AS n_admitted,
       count(*) FILTER (fate = 'skipped') AS n_skipped, count(*) FILTER (fate = 'inserted') AS n_inserted,
       count(*) FILTER (fate = 'updated') AS n_updated, count(*) FILTER (fate = 'unchanged') AS n_unchanged
FROM runs LEFT JOIN fates USING (fetched_at)
GROUP BY ALL
