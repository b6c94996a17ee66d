SELECT id, season, count(*)::INT AS days,
       max(date) FILTER (value < 0 AND date < middle) AS last_frost,
       min(date) FILTER (value < 0 AND date >= middle) AS first_frost,
       (first_frost - last_frost - 1)::INT AS frost_free_days
FROM (SELECT *, year(if(latitude >= 0, date, date - INTERVAL 6 MONTH))::INT AS season,
             if(latitude >= 0, make_date(season, 7, 1), make_date(season + 1, 1, 1)) AS middle
      FROM readings JOIN positions USING (id)
      WHERE element = 'TMIN')
GROUP BY id, season
