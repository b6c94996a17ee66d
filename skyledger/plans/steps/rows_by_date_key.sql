SELECT day AS date, dated.date AS date_key,
       count(DISTINCT day) AS days, count(*) AS row_count
FROM dated
WHERE day IS NOT NULL
GROUP BY ALL
