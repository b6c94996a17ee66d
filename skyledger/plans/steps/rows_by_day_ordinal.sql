SELECT day(day) || CASE WHEN day(day) // 10 = 1 THEN 'th'
                        ELSE coalesce(['st', 'nd', 'rd'][day(day) % 10], 'th') END AS day_suffix,
       count(DISTINCT day) AS days, count(*) AS row_count
FROM dated
WHERE day IS NOT NULL
GROUP BY ALL
