SELECT make_date(year(day), 3 * quarter(day) - 2, 1) AS first_day_of_quarter,
       last_day(make_date(year(day), 3 * quarter(day), 1)) AS last_day_of_quarter,
       count(DISTINCT day) AS days, count(*) AS row_count
FROM dated
WHERE day IS NOT NULL
GROUP BY ALL
