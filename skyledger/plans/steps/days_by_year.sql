SELECT file_year, id, date, low AS tmin, high AS tmax, mean AS tavg FROM file_days
