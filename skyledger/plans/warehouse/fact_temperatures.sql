SELECT row_number() OVER (ORDER BY file_year, date, key) AS id, key AS station_id,
       d.id AS station_code, file_year::VARCHAR AS year, date, tmin, tmax, tavg
FROM file_days d
JOIN (SELECT id, row_number() OVER (ORDER BY id)::INT AS key FROM members) m ON m.id = d.id
WHERE day IS NOT NULL AND tavg IS NOT NULL
