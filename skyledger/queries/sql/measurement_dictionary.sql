SELECT period, resolution,
       row_number() OVER (
           PARTITION BY period, resolution ORDER BY abbreviation, name, unit, height NULLS FIRST) AS place,
       abbreviation, name, unit, height
FROM (SELECT period, resolution, abbreviation, name, unit, height FROM listed_capabilities
      UNION
      SELECT 'all', resolution, abbreviation, name, unit, height FROM listed_capabilities)
