WITH totals AS (
    SELECT field, span_hours, round(sum(value) OVER span, 6) AS peak_mm, ts AS peak_end,
           count(*) OVER span AS n_points
    FROM (SELECT *, unnest([1, 3, 6, 24]) AS span_hours FROM points WHERE measurement = 'R10' AND value >= 0)
    WINDOW span AS (PARTITION BY field, span_hours ORDER BY epoch_us(ts)
                    RANGE BETWEEN span_hours * 3600000000 - 1 PRECEDING AND CURRENT ROW)
)
SELECT * FROM totals
QUALIFY row_number() OVER (PARTITION BY field, span_hours ORDER BY peak_mm DESC, peak_end) = 1
