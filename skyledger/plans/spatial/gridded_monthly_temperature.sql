WITH reach AS (
    SELECT id, north::INT AS grid_latitude, east::INT AS grid_longitude,
           round(2 * 6371000 * asin(sqrt(least(1,
               sin(radians(north - latitude) / 2) ^ 2
               + cos(radians(latitude)) * cos(radians(north))
                 * sin(radians(east - longitude) / 2) ^ 2)))) AS distance_m
    FROM (SELECT *, unnest(range(-180, 180)) AS east
          FROM positions JOIN range(-89, 90) parallels(north) ON abs(north - latitude) < 1)
)
SELECT grid_latitude, grid_longitude, month_start, count(*) AS stations,
       weighted_avg(mean_tavg, 1 / greatest(distance_m, 1000) ^ 2) AS mean_tavg
FROM monthly JOIN reach USING (id)
WHERE distance_m <= 100000
GROUP BY grid_latitude, grid_longitude, month_start
