SELECT measurement, ts, count(*) AS n_fields, list(struct_pack(field, value) ORDER BY field) AS station_values
FROM points
GROUP BY ALL
