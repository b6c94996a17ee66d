SELECT id, element, month_start, days, count(*) OVER twins AS copies,
       first(id) OVER twins AS first_id, first(month_start) OVER twins AS first_month
FROM (SELECT id, element, date_trunc('month', date)::DATE AS month_start, count(*)::INT AS days,
             string_agg(day(date) || ':' || value ORDER BY date) AS content
      FROM readings
      WHERE element IN ('TMIN', 'TMAX')
      GROUP BY ALL
      HAVING days >= 20 AND count(DISTINCT value) >= 3)
WINDOW twins AS (PARTITION BY element, content ORDER BY month_start, id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY copies > 1
