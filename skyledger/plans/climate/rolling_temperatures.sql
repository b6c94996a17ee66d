SELECT id, date, tavg, (count(*) OVER recent)::INT AS days, avg(tavg) OVER recent AS rolling_mean,
       min(tavg) OVER recent AS rolling_min, max(tavg) OVER recent AS rolling_max
FROM filled
WINDOW recent AS (PARTITION BY id ORDER BY date RANGE INTERVAL 29 DAY PRECEDING)
