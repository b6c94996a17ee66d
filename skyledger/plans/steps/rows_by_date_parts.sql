SELECT day(day)::INT AS day_of_month, dayofyear(day)::INT AS day_of_year,
       month(day)::INT AS month_actual, quarter(day)::INT AS quarter_actual,
       year(day)::INT AS year_actual,
       count(DISTINCT day) AS days, count(*) AS row_count
FROM dated
WHERE day IS NOT NULL
GROUP BY ALL
