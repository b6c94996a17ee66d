SELECT country, kind,
       row_number() OVER (PARTITION BY country, kind
                          ORDER BY if(kind = 'hottest', -1, 1) * value::BIGINT, date,
                                   station_id)::INT AS place,
       station_id, date, value
FROM (SELECT country, 'hottest' AS kind, station_id, date, max(tmax) AS value FROM flat GROUP BY ALL
      UNION ALL
      SELECT country, 'coldest', station_id, date, min(tmin) FROM flat GROUP BY ALL)
QUALIFY place <= 10
