SELECT ceil(day(day) / 7)::INT AS week_of_month,
       count(DISTINCT day) AS days, count(*) AS row_count
FROM dated
WHERE day IS NOT NULL
GROUP BY ALL
