WITH listed AS (
    SELECT *, number - row_number() OVER (
                  PARTITION BY wsi, gh_id, full_name, x, y, elevation ORDER BY number) AS stretch
    FROM listed_stations JOIN complete_periods USING (period)
)
SELECT wsi, row_number() OVER (PARTITION BY wsi ORDER BY min(period)) AS version_no,
       min(period) AS first_period, max(period) AS last_period, gh_id, full_name, x, y, elevation,
       max(period) = (SELECT max(period) FROM complete_periods) AS is_current
FROM listed
GROUP BY wsi, gh_id, full_name, x, y, elevation, stretch
