SELECT id, year(date)::INT AS year_actual,
       count(tmin)::INT AS tmin_days, count(tmax)::INT AS tmax_days,
       (count(*) FILTER (tmin < 0))::INT AS frost_days,
       (count(*) FILTER (tmin > 200))::INT AS tropical_nights,
       (count(*) FILTER (tmax < 0))::INT AS ice_days,
       (count(*) FILTER (tmax > 250))::INT AS summer_days,
       avg(tmax::BIGINT - tmin) AS mean_range
FROM reported
WHERE coalesce(tmin, tmax) IS NOT NULL
GROUP BY id, year_actual
