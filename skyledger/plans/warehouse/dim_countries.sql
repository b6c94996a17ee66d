SELECT row_number() OVER (ORDER BY code NULLS FIRST, name NULLS FIRST)::INT AS id, *
FROM countries JOIN first_version ON true
UNION ALL BY NAME
SELECT 0 AS id, 1 AS version
