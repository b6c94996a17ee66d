SELECT file_year, low IS NOT NULL AS has_tmin, high IS NOT NULL AS has_tmax,
       mean IS NOT NULL AS has_tavg, count(*) AS station_days, count(DISTINCT id) AS stations,
       count(*) FILTER (tmin > tmax) AS inverted_days, avg(tavg) AS mean_tavg
FROM file_days
WHERE id IS NOT NULL AND day IS NOT NULL AND tavg IS NOT NULL
GROUP BY ALL
