SELECT *, TRY_CAST(regexp_extract(file_name, '^(\d{4})\.csv$', 1) AS INT) AS file_year
FROM observation_lines
