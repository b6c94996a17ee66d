SELECT id, element, year(month_end)::INT AS year_actual, sum(n)::INT AS days,
       sum(n) / dayofyear(make_date(year_actual, 12, 31)) AS completeness,
       (count(*) FILTER (n = day(month_end)))::INT AS complete_months,
       min(earliest) AS first_date, max(latest) AS last_date
FROM (SELECT id, element, last_day(date) AS month_end, count(*) AS n, min(date) AS earliest,
             max(date) AS latest
      FROM readings
      WHERE element IS NOT NULL
      GROUP BY ALL)
GROUP BY id, element, year_actual
