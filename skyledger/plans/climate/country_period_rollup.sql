SELECT (3 - bit_count(grouping(country, year_actual, quarter_actual)))::INT AS depth, country,
       year_actual, quarter_actual, count(*) AS facts, count(DISTINCT station_id) AS stations,
       avg(tavg) AS mean_tavg, min(tmin) AS lowest, max(tmax) AS highest
FROM flat
GROUP BY ROLLUP (country, year_actual, quarter_actual)
