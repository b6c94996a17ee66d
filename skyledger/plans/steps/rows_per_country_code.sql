SELECT left(id, 2) AS country_code, count(*) AS row_count FROM observations GROUP BY ALL
