SELECT country, date::DATE AS date, count(*) AS facts, count(DISTINCT station_id) AS stations,
       avg(tavg) AS mean_tavg, min(tmin)::INT AS lowest, max(tmax)::INT AS highest
FROM mart
WHERE date BETWEEN '2020-06-01' AND '2020-12-31'
GROUP BY ALL
