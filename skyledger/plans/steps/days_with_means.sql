SELECT file_year, id, date, tmin, tmax, tavg FROM file_days
