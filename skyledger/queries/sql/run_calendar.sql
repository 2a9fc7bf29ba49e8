WITH fetches AS (
    SELECT date_trunc('hour', fetched_at) AS run_hour, fetched_at, file_id FROM downloads WHERE origin = 'feed'
), hours AS (
    SELECT unnest(generate_series(min(run_hour), max(run_hour), INTERVAL 1 HOUR)) AS run_hour FROM fetches
)
SELECT run_hour, count(DISTINCT fetched_at) AS n_runs, count(file_id) AS n_files,
       run_hour - INTERVAL 60 MINUTE AS window_start, run_hour - INTERVAL 10 MINUTE AS window_end,
       strftime(window_start, '%Y%m%d') AS feed_date,
       strftime(date_trunc('month', run_hour) - INTERVAL 1 MONTH, '%Y%m') AS previous_period,
       strftime(date_trunc('month', run_hour) - INTERVAL 1 MONTH, '%Y-%m-%dT%H:%M:%SZ') AS month_start,
       strftime(date_trunc('month', run_hour) - INTERVAL 1 SECOND, '%Y-%m-%dT%H:%M:%SZ') AS month_end,
       day(run_hour) = 15 AND hour(run_hour) = 2 AS refresh_due
FROM hours LEFT JOIN fetches USING (run_hour)
GROUP BY run_hour
