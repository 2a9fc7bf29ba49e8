WITH usable AS (
    SELECT *, lead(ts) OVER series AS next_ts, lead(value) OVER series AS next_value,
           time_bucket(INTERVAL 10 MINUTE, ts) AS slot
    FROM points
    WHERE measurement IN ('T', 'H', 'P') AND value <> -999
    WINDOW series AS (PARTITION BY measurement, field ORDER BY ts)
)
SELECT measurement, field, ts, value, false AS interpolated FROM usable WHERE ts = slot
UNION ALL
SELECT measurement, field, instant,
       value + (next_value - value) * epoch(instant - ts) / epoch(next_ts - ts), true
FROM (SELECT *, unnest(range(slot + INTERVAL 10 MINUTE, next_ts, INTERVAL 10 MINUTE)) AS instant
      FROM usable WHERE next_ts <= ts + INTERVAL 60 MINUTE)
