-- The complete months, numbered in order.
SELECT period, row_number() OVER (ORDER BY period) AS number, lag(period) OVER (ORDER BY period) AS previous_period
FROM (SELECT DISTINCT period FROM snapshot_files WHERE complete)
