SELECT * FROM flat
