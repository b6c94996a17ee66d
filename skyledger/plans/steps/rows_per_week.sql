SELECT date_trunc('week', day)::DATE AS first_day_of_week,
       date_trunc('week', day)::DATE + 6 AS last_day_of_week,
       count(DISTINCT day) AS days, count(*) AS row_count
FROM dated
WHERE day IS NOT NULL
GROUP BY ALL
