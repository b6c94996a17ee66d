SELECT * RENAME (id AS station_id) FROM stations JOIN first_version ON true
