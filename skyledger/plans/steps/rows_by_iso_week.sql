SELECT isodow(day)::INT AS day_of_week, week(day)::INT AS week_of_year,
       count(DISTINCT day) AS days, count(*) AS row_count
FROM dated
WHERE day IS NOT NULL
GROUP BY ALL
