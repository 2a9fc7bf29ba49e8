WITH wet AS (
    SELECT *, coalesce(ts >= lag(ts) OVER (PARTITION BY field ORDER BY ts) + INTERVAL 60 MINUTE, true) AS opens
    FROM points
    WHERE measurement = 'R10' AND value > 0
)
SELECT field, min(ts) AS event_start, max(ts) AS event_end, count(*) AS n_points,
       sum(value) AS total_mm, max(value) AS peak_mm
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY field ORDER BY ts) AS event FROM wet)
GROUP BY field, event
