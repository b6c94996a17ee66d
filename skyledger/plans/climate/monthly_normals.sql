SELECT id, month(month_start)::INT AS month_actual, count(*)::INT AS years,
       avg(mean_tavg) AS normal, stddev_samp(mean_tavg) AS stddev, min(mean_tavg) AS coldest,
       max(mean_tavg) AS warmest
FROM monthly
WHERE year(month_start) BETWEEN 1991 AND 2020
GROUP BY ALL
