WITH sides AS (
    SELECT -1 AS side, * FROM points
    UNION ALL
    SELECT 1, * FROM points_after_withdrawals
), wet AS (
    SELECT *, coalesce(ts >= lag(ts) OVER (PARTITION BY side, field ORDER BY ts) + INTERVAL 60 MINUTE, true) AS opens
    FROM sides
    WHERE measurement = 'R10' AND value > 0
), grouped AS (
    SELECT 'daily_rollup' AS table_name, *, ts::DATE - DATE '1970-01-01' AS number FROM sides
    UNION ALL
    SELECT 'rain_events', * EXCLUDE (opens), sum(opens::INT) OVER (PARTITION BY side, field ORDER BY ts) FROM wet
), summaries AS (
    SELECT table_name, side, measurement, field, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_points,
           min(value) FILTER (table_name = 'daily_rollup') AS lowest, max(value) AS highest, sum(value) AS amount
    FROM grouped
    GROUP BY table_name, side, measurement, field, number
), compared AS (
    SELECT table_name, first_ts, last_ts, count_if(side < 0) AS n_kept, count_if(side > 0) AS n_fresh,
           sum(side) <> 0 OR abs(sum(side * amount)) > 1e-6 + 1e-12 * sum(abs(amount)) AS differs
    FROM summaries
    GROUP BY table_name, measurement, field, first_ts, last_ts, n_points, lowest, highest
)
SELECT table_name, day::DATE AS day, sum(n_kept)::BIGINT AS n_kept, sum(n_fresh)::BIGINT AS n_fresh
FROM (SELECT *, unnest(generate_series(first_ts::DATE, last_ts::DATE, INTERVAL 1 DAY)) AS day FROM compared)
GROUP BY ALL
HAVING bool_or(differs)
