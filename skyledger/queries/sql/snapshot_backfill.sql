SELECT measurement, station.gh_id AS field, ts, arg_max(value, (reading.file_id, reading.pos)) AS value,
       epoch_ns(ts) AS time_ns
FROM checked_readings reading
JOIN listed_stations station ON station.period = reading.stamp AND station.wsi = reading.spelled_wsi
WHERE kind = '10m' AND station.gh_id IS NOT NULL
GROUP BY measurement, station.gh_id, ts
