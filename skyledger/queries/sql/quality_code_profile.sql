SELECT kind, stamp AS period, element, value_type,
       CASE WHEN quality = 0 THEN 'good' WHEN quality <> 0 THEN 'flagged' ELSE 'unknown' END AS quality_class,
       count(*) AS n_readings, count(DISTINCT wsi) AS n_stations
FROM data_rows
WHERE origin = 'archive' AND reason IS NULL
GROUP BY ALL
