SELECT m.*, element, firstyear, lastyear, first_version.*
FROM (SELECT row_number() OVER (ORDER BY members.id)::INT AS id, members.id AS station_code
      FROM members
      UNION ALL SELECT 0, NULL) m
LEFT JOIN inventory i ON i.id = m.station_code
JOIN first_version ON true
