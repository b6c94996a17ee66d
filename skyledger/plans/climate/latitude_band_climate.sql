SELECT CASE WHEN latitude BETWEEN -90 AND 90 THEN floor(latitude / 10)::INT * 10 END
           AS latitude_band,
       CASE WHEN elevation BETWEEN -500 AND 9000 THEN floor(elevation / 500)::INT * 500 END
           AS elevation_band,
       year_actual // 10 * 10 AS decade, quarter_actual, count(*) AS facts,
       avg(tavg) AS mean_tavg, avg(tmax::BIGINT - tmin) AS mean_range
FROM flat
GROUP BY ALL
