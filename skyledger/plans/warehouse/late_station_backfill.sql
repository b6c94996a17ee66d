SELECT id AS station_code, file_year::VARCHAR AS year, date, tmin, tmax, tavg
FROM file_days
SEMI JOIN station_changes USING (id)
ANTI JOIN stations USING (id)
JOIN countries ON code = left(id, 2)
WHERE day IS NOT NULL AND tavg IS NOT NULL
