WITH readings AS (
    SELECT *, row_number() OVER (PARTITION BY field ORDER BY ts) AS place FROM points WHERE measurement = 'T'
)
SELECT own.field, own.ts, own.value, median(other.value) AS local_median, count(*) AS n_neighbours
FROM (SELECT *, place + unnest([-3, -2, -1, 1, 2, 3]) AS other_place FROM readings) own
JOIN readings other ON other.field = own.field AND other.place = own.other_place
WHERE abs(epoch(other.ts - own.ts)) <= 1800
GROUP BY own.field, own.ts, own.value
HAVING n_neighbours >= 3 AND round(abs(own.value - local_median), 6) > 5
