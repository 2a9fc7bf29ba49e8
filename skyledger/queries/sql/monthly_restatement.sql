WITH ready AS (
    SELECT kind
    FROM file_links
    JOIN (VALUES ('10m', '/data/10min/12/'), ('dly', '/data/daily/12/')) kinds(kind, folder)
      ON ends_with(folder_url, folder) AND regexp_full_match(file_name, kind || '-.+-\d{6}\.json')
    WHERE is_latest
    GROUP BY kind
    HAVING bool_and(ends_with(file_name, '-202412.json')
                    AND file_name IN (SELECT file_name FROM archive_files WHERE body IS NOT NULL))
), writes AS (
    SELECT measurement, field, ts, value, (0, 0, 0) AS turn
    FROM points
    WHERE strftime(ts, '%Y%m') <> '202412' OR '10m' NOT IN (SELECT kind FROM ready)
    UNION ALL
    SELECT measurement, field, ts, value, (if(kind = 'dly', 2, 1), file_id, pos)
    FROM restated_readings SEMI JOIN ready USING (kind)
    WHERE stamp = '202412' AND field IS NOT NULL
)
SELECT measurement, field, ts, arg_max(value, turn) AS value FROM writes GROUP BY ALL
