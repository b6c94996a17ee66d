SELECT strftime(day, '%m%Y') AS mmyyyy, strftime(day, '%m%d%Y') AS mmddyyyy,
       count(DISTINCT day) AS days, count(*) AS row_count
FROM dated
WHERE day IS NOT NULL
GROUP BY ALL
