SELECT id, date_trunc('month', date)::DATE AS month_start, count(*)::INT AS days,
       avg(tmin) AS mean_tmin, avg(tmax) AS mean_tmax, avg(tavg) AS mean_tavg,
       min(tmin) AS lowest, first(date ORDER BY tmin, date) AS lowest_date,
       max(tmax) AS highest, first(date ORDER BY tmax DESC, date) AS highest_date
FROM filled
GROUP BY id, month_start
