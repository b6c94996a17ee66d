SELECT 'stage' AS layer, 'stations' AS table_name, count(*) AS row_count FROM stations
UNION ALL SELECT 'stage', 'inventory', count(*) FROM inventory
UNION ALL SELECT 'stage', 'states', count(*) FROM states
UNION ALL SELECT 'stage', 'countries', count(*) FROM countries
UNION ALL SELECT 'dwh', 'dim_calendar', DATE '2023-10-17' - DATE '1750-01-01' + 1
UNION ALL SELECT 'dwh', 'dim_countries', count(*) + 1 FROM countries
UNION ALL SELECT 'dwh', 'dim_states', count(*) + 1 FROM states
UNION ALL SELECT 'dwh', 'dim_stations', count(*) + 1 FROM members
UNION ALL SELECT 'dwh', 'dim_inventory', count(*) + 1 FROM members LEFT JOIN inventory USING (id)
