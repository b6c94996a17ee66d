SELECT * FROM numbered_stations
