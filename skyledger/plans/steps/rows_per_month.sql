SELECT make_date(year(day), month(day), 1) AS first_day_of_month,
       last_day(day) AS last_day_of_month,
       count(DISTINCT day) AS days, count(*) AS row_count
FROM dated
WHERE day IS NOT NULL
GROUP BY ALL
