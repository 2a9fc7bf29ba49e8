WITH targets AS (SELECT DISTINCT target_hour FROM data_files WHERE origin = 'feed')
SELECT wsi, element, ts, min(fetched_at) AS first_seen,
       CASE WHEN ts > date_trunc('hour', ts) + INTERVAL 50 MINUTE THEN 'outside_window'
            WHEN date_trunc('hour', ts) NOT IN (SELECT target_hour FROM targets) THEN 'no_run'
            ELSE 'not_delivered' END AS reason
FROM feed_floats
WHERE date_trunc('hour', ts) >= (SELECT min(target_hour) FROM targets)
  AND date_trunc('hour', ts) <= (SELECT max(target_hour) FROM targets)
GROUP BY wsi, element, ts
HAVING NOT bool_or(admitted)
