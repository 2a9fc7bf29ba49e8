WITH marked AS (
    SELECT *, coalesce(value <> lag(value) OVER series OR ts > lag(ts) OVER series + INTERVAL 30 MINUTE,
                       true) AS opens
    FROM points
    WHERE measurement IN ('T', 'P', 'F', 'D')
    WINDOW series AS (PARTITION BY measurement, field ORDER BY ts)
)
SELECT measurement, field, min(ts) AS run_start, max(ts) AS run_end, min(value) AS value, count(*) AS n_points
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY measurement, field ORDER BY ts) AS run FROM marked)
GROUP BY measurement, field, run
HAVING max(ts) >= min(ts) + INTERVAL 2 HOUR
