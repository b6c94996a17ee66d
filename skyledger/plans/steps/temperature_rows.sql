SELECT * FROM observations WHERE element IN ('TMIN', 'TMAX', 'TAVG')
