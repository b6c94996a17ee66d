SELECT DISTINCT 'dim_stations' AS table_name, 'country_id' AS column_name, id AS station_code,
       NULL::VARCHAR AS year, NULL::INT AS date
FROM stations ANTI JOIN countries ON code = left(id, 2)
UNION ALL
SELECT 'fact_temperatures', 'date', id, file_year::VARCHAR, date
FROM file_days SEMI JOIN stations USING (id)
WHERE date IS NULL
UNION ALL
SELECT 'fact_temperatures', unnest(['tmin', 'tmax', 'tavg']), id, file_year::VARCHAR, date
FROM file_days SEMI JOIN stations USING (id)
WHERE tavg IS NULL
