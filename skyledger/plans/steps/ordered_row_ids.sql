SELECT row_number() OVER (ORDER BY file_year, date NULLS FIRST, id NULLS FIRST) AS row_id, *
FROM (SELECT DISTINCT file_year, date, id FROM observations)
