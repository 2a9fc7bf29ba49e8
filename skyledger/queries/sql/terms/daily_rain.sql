-- Each field's rainfall by day.
SELECT field, ts::DATE AS utc_day, arg_max(value, ts) AS rain_mm
FROM points
WHERE measurement = 'SRA' AND value >= 0
GROUP BY ALL
