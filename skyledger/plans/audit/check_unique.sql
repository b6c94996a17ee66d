SELECT *
FROM (
    SELECT 'observations' AS table_name, id AS code, element, date, count(*) AS row_count,
           count(DISTINCT t) AS distinct_rows
    FROM observations t
    WHERE id IS NOT NULL AND element IS NOT NULL AND date IS NOT NULL
    GROUP BY id, element, date
    UNION ALL
    SELECT 'inventory', id, element, NULL, count(*), count(DISTINCT t)
    FROM inventory t WHERE id IS NOT NULL AND element IS NOT NULL GROUP BY id, element
    UNION ALL
    SELECT 'stations', id, NULL, NULL, count(*), count(DISTINCT t)
    FROM stations t WHERE id IS NOT NULL GROUP BY id
    UNION ALL
    SELECT 'states', code, NULL, NULL, count(*), count(DISTINCT t)
    FROM states t WHERE code IS NOT NULL GROUP BY code
    UNION ALL
    SELECT 'countries', code, NULL, NULL, count(*), count(DISTINCT t)
    FROM countries t WHERE code IS NOT NULL GROUP BY code
)
WHERE row_count > 1
