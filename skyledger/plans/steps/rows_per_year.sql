SELECT make_date(year(day), 1, 1) AS first_day_of_year,
       make_date(year(day), 12, 31) AS last_day_of_year,
       count(DISTINCT day) AS days, count(*) AS row_count
FROM dated
WHERE day IS NOT NULL
GROUP BY ALL
