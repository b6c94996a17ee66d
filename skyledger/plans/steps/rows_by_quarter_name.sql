SELECT ['First', 'Second', 'Third', 'Fourth'][quarter(day)] AS quarter_name,
       count(DISTINCT day) AS days, count(*) AS row_count
FROM dated
WHERE day IS NOT NULL
GROUP BY ALL
