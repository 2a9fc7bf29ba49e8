SELECT measurement, field, ts, value
FROM points
WHERE NOT regexp_matches(measurement, '^#|^$|\\([tnr]|$)') AND NOT regexp_matches(field, '\\([tnr]|$)')
