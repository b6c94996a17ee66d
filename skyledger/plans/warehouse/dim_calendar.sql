SELECT key AS id, d AS date, (d - DATE '1970-01-01') * 86400 AS epoch,
       day(d) || CASE WHEN day(d) // 10 = 1 THEN 'th'
                      ELSE coalesce(['st', 'nd', 'rd'][day(d) % 10], 'th') END AS day_suffix,
       dayname(d) AS day_name, isodow(d)::INT AS day_of_week, day(d)::INT AS day_of_month,
       (d - q + 1)::INT AS day_of_quarter, dayofyear(d)::INT AS day_of_year,
       ceil(day(d) / 7)::INT AS week_of_month, week(d)::INT AS week_of_year,
       month(d)::INT AS month_actual, monthname(d) AS month_name,
       strftime(d, '%b') AS month_name_short, quarter(d)::INT AS quarter_actual,
       ['First', 'Second', 'Third', 'Fourth'][quarter(d)] AS quarter_name,
       year(d)::INT AS year_actual, w AS first_day_of_week, w + 6 AS last_day_of_week,
       make_date(year(d), month(d), 1) AS first_day_of_month, last_day(d) AS last_day_of_month,
       q AS first_day_of_quarter, last_day(q + 70) AS last_day_of_quarter,
       make_date(year(d), 1, 1) AS first_day_of_year,
       make_date(year(d), 12, 31) AS last_day_of_year,
       strftime(d, '%m%Y') AS mmyyyy, strftime(d, '%m%d%Y') AS mmddyyyy, isodow(d) > 5 AS weekend,
       coalesce(observations, 0) AS observations
FROM (SELECT DATE '1750-01-01' + range::INT AS d, strftime(d, '%Y%m%d')::INT AS key,
             date_trunc('week', d)::DATE AS w, date_trunc('quarter', d)::DATE AS q
      FROM range(100001))
LEFT JOIN (SELECT date AS key, count(*) AS observations FROM observations GROUP BY date) USING (key)
