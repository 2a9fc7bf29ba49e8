SELECT measurement, field, ts, arg_max(value, (file_id, pos)) AS value,
       epoch_ns(ts) AS time_ns, strftime(ts, '%Y%m') AS period
FROM checked_readings
WHERE kind = '10m' AND field IS NOT NULL
GROUP BY measurement, field, ts
