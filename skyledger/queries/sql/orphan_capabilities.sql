SELECT period, resolution, wsi, count(*) AS n_rows,
       count(DISTINCT (abbreviation, name, unit, height)) AS n_descriptors,
       (SELECT max(earlier.period) FROM listed_stations earlier
        WHERE earlier.wsi = orphan.wsi AND earlier.period < orphan.period) AS last_listed_in
FROM capabilities orphan ANTI JOIN listed_stations USING (period, wsi)
GROUP BY period, resolution, wsi
