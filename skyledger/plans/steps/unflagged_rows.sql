SELECT * FROM observations WHERE q_flag IS NULL
