SELECT row_number() OVER (ORDER BY s.station_id, c.id, s.id)::INT AS id, s.station_id,
       c.id AS country_id, c.name AS country, s.* EXCLUDE (id, station_id), first_version.*
FROM numbered_stations s
JOIN (SELECT row_number() OVER (ORDER BY code NULLS FIRST, name NULLS FIRST)::INT AS id, *
      FROM countries) c ON c.code = left(s.station_id, 2)
JOIN first_version ON true
UNION ALL BY NAME
SELECT 0 AS id, 0 AS country_id, 1 AS version
