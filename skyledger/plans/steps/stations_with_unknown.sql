SELECT * FROM numbered_stations JOIN first_version ON true
UNION ALL BY NAME
SELECT 0 AS id, 1 AS version
