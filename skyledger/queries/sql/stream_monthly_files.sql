SELECT measurement, field, ts, value, kind, file_id
FROM restated_readings
WHERE field IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY measurement, field, ts ORDER BY kind = 'dly' DESC, file_id DESC, pos DESC) = 1
