SELECT id, ((dayofyear(date) + shift + 365) % 366 + 1)::INT AS day_of_year,
       count(*)::INT AS samples, avg(tavg) AS normal, stddev_samp(tavg) AS stddev
FROM (SELECT *, unnest(range(-7, 8)) AS shift FROM filled WHERE year(date) BETWEEN 1991 AND 2020)
GROUP BY ALL
HAVING samples >= 10
