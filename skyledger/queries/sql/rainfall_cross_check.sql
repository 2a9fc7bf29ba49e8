WITH rain AS (
    SELECT wsi, element, ts, arg_max(value, (file_id, pos)) AS value
    FROM checked_readings
    WHERE (kind, element) IN (('10m', 'R10'), ('dly', 'SRA'))
    GROUP BY ALL
)
SELECT wsi, ts::DATE AS utc_day, arg_max(value, ts) FILTER (element = 'SRA') AS daily_mm,
       sum(value) FILTER (element = 'R10') AS summed_mm, count(*) FILTER (element = 'R10') AS n_readings,
       round(abs(daily_mm - summed_mm), 6) <= 0.2 AS agrees
FROM rain
GROUP BY wsi, utc_day
HAVING count(DISTINCT element) = 2
