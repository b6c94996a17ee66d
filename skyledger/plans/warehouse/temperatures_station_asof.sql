SELECT id, date, version, latitude, longitude, elevation, name, tmin, tmax, tavg
FROM filled LEFT JOIN versions ON station_id = id AND date BETWEEN start_ts AND end_ts
