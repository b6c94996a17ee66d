SELECT * FROM mart_without_nulls
