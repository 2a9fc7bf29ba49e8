SELECT field, strftime(ts, '%Y%m') AS period,
       if(speed.value < 0.5, -1, floor((direction.value + 11.25) / 22.5) % 16)::INTEGER AS sector,
       count(*) AS n_pairs, count(*) / sum(count(*)) OVER (PARTITION BY field, period) AS share,
       avg(speed.value) AS mean_speed, max(speed.value) AS max_speed
FROM points speed JOIN points direction USING (field, ts)
WHERE speed.measurement = 'F' AND direction.measurement = 'D' AND speed.value >= 0 AND direction.value BETWEEN 0 AND 360
GROUP BY field, period, sector
