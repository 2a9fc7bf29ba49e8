WITH writes AS (
    SELECT measurement, wsi, ts, value, (if(kind = 'dly', 2, 1), file_id, pos) AS turn, false AS provisional
    FROM restated_readings
    UNION ALL
    SELECT measurement, wsi, ts, value, (3, file_id, pos), true FROM feed_floats WHERE admitted
)
SELECT measurement, field, ts, arg_max(value, turn) AS value, bool_or(provisional) AS provisional
FROM writes
JOIN (SELECT upper(wsi) AS wsi, arg_min(gh_id, station_id) AS field FROM built_stations GROUP BY 1) USING (wsi)
GROUP BY ALL
