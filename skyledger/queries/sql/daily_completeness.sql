WITH filled AS (
    SELECT measurement, field, ts::DATE AS utc_day, count(*) AS stored,
           count(DISTINCT time_bucket(INTERVAL 10 MINUTE, ts)) AS slots
    FROM points
    WHERE measurement <> 'SRA'
    GROUP BY ALL
)
SELECT measurement, field, utc_day, coalesce(stored, 0) AS n_points, coalesce(slots, 0) AS n_slots,
       n_slots / 144 AS completeness
FROM (SELECT measurement, field, min(utc_day) AS first_day FROM filled GROUP BY ALL)
JOIN (SELECT DISTINCT utc_day FROM filled) ON utc_day >= first_day
LEFT JOIN filled USING (measurement, field, utc_day)
