WITH scores AS (
    SELECT ts::DATE AS utc_day, category, field, max(sign * value) AS score, sign * score AS value
    FROM points
    JOIN (VALUES ('warmest', 'T', 1), ('coldest', 'T', -1), ('wettest', 'SRA', 1))
         categories(category, measurement, sign) USING (measurement)
    WHERE points.value <> -999
    GROUP BY utc_day, category, field, sign
)
SELECT utc_day, category,
       (row_number() OVER (PARTITION BY utc_day, category ORDER BY score DESC, field))::INT AS place,
       field, value, full_name
FROM scores LEFT JOIN field_stations USING (field)
QUALIFY place <= 10
