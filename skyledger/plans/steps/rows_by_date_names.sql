SELECT dayname(day) AS day_name, monthname(day) AS month_name,
       strftime(day, '%b') AS month_name_short,
       count(DISTINCT day) AS days, count(*) AS row_count
FROM dated
WHERE day IS NOT NULL
GROUP BY ALL
