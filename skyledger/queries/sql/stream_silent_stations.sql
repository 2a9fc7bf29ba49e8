SELECT run_at, wsi, max(ts) AS last_ts, (epoch_us(run_at) - epoch_us(max(ts))) // 60000000 AS silent_minutes
FROM (SELECT DISTINCT fetched_at AS run_at FROM downloads WHERE origin = 'feed')
JOIN feed_floats ON fetched_at <= run_at
WHERE ts <= fetched_at
GROUP BY run_at, wsi
HAVING max(ts) < run_at - INTERVAL 90 MINUTE
