SELECT file_year, day AS date, dayname(day) AS day_name, id AS station_id, country, low AS tmin,
       high AS tmax, mean AS tavg
FROM file_days JOIN members USING (id)
WHERE day IS NOT NULL
