SELECT row_number() OVER (ORDER BY file_year, date NULLS FIRST, d.id NULLS FIRST) AS id, file_year,
       d.id AS station_code, date, tmin, tmax, tavg
FROM file_days d
