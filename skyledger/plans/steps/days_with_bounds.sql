SELECT file_year, id, date, tmin, tmax, mean AS tavg FROM file_days
