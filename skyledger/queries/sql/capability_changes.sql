WITH sensors AS (
    SELECT period, wsi, resolution, abbreviation,
           list_sort(list(DISTINCT struct_pack(name, unit, height))) AS descriptors
    FROM listed_capabilities
    GROUP BY ALL
), later AS (
    SELECT * FROM sensors JOIN complete_periods USING (period) WHERE previous_period IS NOT NULL
), earlier AS (
    SELECT sensors.* EXCLUDE (period), following.period, previous_period
    FROM sensors JOIN complete_periods following ON following.previous_period = sensors.period
)
SELECT period, wsi, resolution, abbreviation, previous_period,
       CASE WHEN earlier.descriptors IS NULL THEN 'added'
            WHEN later.descriptors IS NULL THEN 'removed'
            ELSE 'altered' END AS change_type
FROM earlier FULL JOIN later USING (period, previous_period, wsi, resolution, abbreviation)
WHERE earlier.descriptors IS DISTINCT FROM later.descriptors
