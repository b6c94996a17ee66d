SELECT d.id, file_year, date, low AS tmin, high AS tmax, mean AS tavg, s.id AS station_key
FROM file_days d JOIN numbered_stations s ON s.station_id = d.id
