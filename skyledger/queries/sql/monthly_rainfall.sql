WITH days AS (
    SELECT *, strftime(utc_day, '%Y%m') AS period, rain_mm < 1 AS dry,
           day(utc_day) - row_number() OVER (PARTITION BY field, period, dry ORDER BY utc_day) AS spell
    FROM daily_rain
)
SELECT field, period, count(*) AS n_days, sum(rain_mm) AS total_mm, count(*) FILTER (NOT dry) AS n_wet_days,
       max(rain_mm) AS max_mm, first(utc_day ORDER BY rain_mm DESC, utc_day) AS wettest_day,
       max(if(dry, spell_days, 0)) AS longest_dry_spell
FROM (SELECT *, count(*) OVER (PARTITION BY field, period, dry, spell) AS spell_days FROM days)
GROUP BY field, period
