WITH cells AS (
    SELECT 'observations' AS table_name, *
    FROM (UNPIVOT (SELECT * EXCLUDE (date, value, file_year) FROM observations) ON COLUMNS(*))
    UNION ALL
    SELECT 'stations', *
    FROM (UNPIVOT (SELECT * EXCLUDE (latitude, longitude, elevation) FROM stations) ON COLUMNS(*))
    UNION ALL SELECT 'inventory', * FROM (UNPIVOT (SELECT id, element FROM inventory) ON COLUMNS(*))
    UNION ALL SELECT 'states', * FROM (UNPIVOT states ON COLUMNS(*))
    UNION ALL SELECT 'countries', * FROM (UNPIVOT countries ON COLUMNS(*))
)
SELECT table_name, name AS column_name, value,
       CASE WHEN name = 'name' THEN if(table_name = 'stations', 255, 50)
            WHEN name = 'id' THEN 11
            WHEN name = 'wmo_id' THEN 5
            WHEN name IN ('element', 'obs_time') THEN 4
            WHEN name IN ('gsn_flag', 'hcn_crn_flag') THEN 3
            WHEN name IN ('code', 'state') THEN 2
            ELSE 1 END AS width,
       length(rtrim(value, ' '))::INT AS text_length, count(*) AS row_count
FROM cells
GROUP BY table_name, name, value
HAVING text_length > width
