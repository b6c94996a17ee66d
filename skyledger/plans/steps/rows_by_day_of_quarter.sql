SELECT (date_diff('day', date_trunc('quarter', day), day) + 1)::INT AS day_of_quarter,
       count(DISTINCT day) AS days, count(*) AS row_count
FROM dated
WHERE day IS NOT NULL
GROUP BY ALL
