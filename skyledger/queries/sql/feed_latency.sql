WITH runs AS (
    SELECT DISTINCT date_trunc('hour', fetched_at) - INTERVAL 1 HOUR AS target_hour FROM downloads WHERE origin = 'feed'
), arrivals AS (
    SELECT wsi, ts, min(fetched_at) AS first_seen, (epoch_us(first_seen) - epoch_us(ts)) // 60000000 AS delay,
           first_seen >= date_trunc('hour', ts) + INTERVAL 2 HOUR AS overdue
    FROM feed_floats
    WHERE ts <= fetched_at AND ts >= (SELECT min(target_hour) FROM runs)
    GROUP BY wsi, element, ts
), judged AS (
    SELECT *, overdue AND date_trunc('hour', ts) NOT IN (SELECT target_hour FROM runs) AS missed FROM arrivals
)
SELECT wsi, count(*) AS n_readings, count(*) FILTER (overdue AND NOT missed) AS n_late,
       count(*) FILTER (missed) AS n_missed_run,
       median(delay) FILTER (NOT missed) AS median_minutes, max(delay) FILTER (NOT missed) AS max_minutes
FROM judged
GROUP BY wsi
