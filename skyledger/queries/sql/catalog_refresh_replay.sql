WITH stations AS (
    SELECT *, row_number() OVER (ORDER BY period, file_id, pos) AS station_id
    FROM (SELECT * FROM insertable_stations
          QUALIFY row_number() OVER (PARTITION BY key ORDER BY period, file_id, pos) = 1)
), links AS (
    SELECT station_id, min(capability.period) AS linked_in
    FROM listed_capabilities capability
    JOIN stations ON key = lower(strip_accents(capability.wsi)) AND stations.period <= capability.period
    GROUP BY station_id, resolution, lower(strip_accents(rtrim(abbreviation, ' ')))
)
SELECT station_id, wsi, gh_id, full_name, x, y, elevation, period AS inserted_in,
       count(*) AS n_links, max(linked_in) AS last_link_in
FROM stations JOIN links USING (station_id)
GROUP BY ALL
