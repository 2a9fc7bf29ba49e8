SELECT measurement, field, gap_start, gap_end, ceil(steps)::BIGINT - 1 AS n_missing
FROM (SELECT measurement, field, lag(ts) OVER (PARTITION BY measurement, field ORDER BY ts) AS gap_start,
             ts AS gap_end, epoch(gap_end - gap_start) / if(measurement = 'SRA', 86400, 600) AS steps
      FROM points)
WHERE steps > 1
