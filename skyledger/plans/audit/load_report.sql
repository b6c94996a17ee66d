SELECT file_year::VARCHAR AS year, coalesce(expected, false) AS listed,
       coalesce(staged, 0) AS staged_rows, coalesce(loaded, 0) AS fact_rows,
       CASE WHEN staged IS NULL THEN 'missing' WHEN loaded IS NULL THEN 'staged'
            ELSE 'loaded' END AS status
FROM (SELECT file_year, true AS expected FROM archive_years)
FULL JOIN (SELECT file_year, count(*) AS staged FROM observations GROUP BY ALL) USING (file_year)
FULL JOIN (SELECT file_year, count(*) AS loaded FROM facts GROUP BY ALL) USING (file_year)
