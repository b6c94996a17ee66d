SELECT rule, missing_key, count(*) AS row_count
FROM (
    SELECT 'station_country' AS rule, left(id, 2) AS missing_key
    FROM stations ANTI JOIN countries ON code = left(id, 2)
    UNION ALL SELECT 'station_state', state FROM stations ANTI JOIN states ON code = state
    UNION ALL SELECT 'inventory_station', id FROM inventory ANTI JOIN stations USING (id)
    UNION ALL SELECT 'observation_station', id FROM observations ANTI JOIN stations USING (id)
    UNION ALL SELECT 'observation_date', date::VARCHAR FROM dated WHERE day IS NULL
)
WHERE missing_key IS NOT NULL
GROUP BY ALL
