SELECT id, element, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days, value
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY id, element ORDER BY date) AS run
      FROM (SELECT *, (date - 1, value) IS DISTINCT FROM
                      lag((date, value)) OVER (PARTITION BY id, element ORDER BY date) AS starts
            FROM readings
            WHERE element IN ('TMIN', 'TMAX', 'TAVG')))
GROUP BY id, element, run, value
HAVING days >= 7
