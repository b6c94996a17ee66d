SELECT * RENAME (id AS station_id) FROM stations
