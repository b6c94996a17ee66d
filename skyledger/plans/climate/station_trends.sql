WITH means AS (
    SELECT id, month(month_start) AS month, year(month_start) AS year, mean_tavg,
           year(month_start) - avg(year(month_start)) OVER same_month AS lateness,
           mean_tavg - avg(mean_tavg) OVER same_month AS warmth
    FROM monthly
    WINDOW same_month AS (PARTITION BY id, month(month_start))
)
SELECT id, months, pairs, median_trend, linear_trend
FROM (SELECT id, count(*)::INT AS months,
             10 * sum(lateness * warmth) / sum(lateness * lateness) AS linear_trend
      FROM means GROUP BY id)
JOIN (SELECT a.id, count(*) AS pairs,
             10 * median((b.mean_tavg - a.mean_tavg) / (b.year - a.year)) AS median_trend
      FROM means a JOIN means b ON a.id = b.id AND a.month = b.month AND a.year < b.year
      GROUP BY a.id) USING (id)
WHERE pairs >= 12
