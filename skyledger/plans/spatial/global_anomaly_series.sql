SELECT month_start, sum(n)::BIGINT AS stations, count(*)::INT AS cells,
       weighted_avg(mean, cos(radians(south + 2.5))) AS anomaly
FROM (SELECT month_start, least(floor(latitude / 5) * 5, 85) AS south,
             floor(if(longitude = 180, -180, longitude) / 5) AS west, count(*) AS n,
             avg(anomaly) AS mean
      FROM anomalies JOIN positions USING (id)
      WHERE anomaly IS NOT NULL
      GROUP BY ALL)
GROUP BY month_start
