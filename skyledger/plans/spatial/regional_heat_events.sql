WITH RECURSIVE waves AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY start_date, id) AS wave, * FROM {heat_waves}
), links AS MATERIALIZED (
    SELECT a.wave, b.wave AS other
    FROM waves a
    JOIN distances d ON d.id = a.id AND distance_m <= 200000
    JOIN waves b ON b.id = d.other_id AND a.start_date <= b.end_date AND b.start_date <= a.end_date
), reached AS (
    SELECT wave, wave AS other FROM waves
    UNION
    SELECT reached.wave, links.other FROM reached JOIN links ON links.wave = reached.other
), grouped AS (
    SELECT *
    FROM waves JOIN (SELECT wave, min(other) AS event FROM reached GROUP BY wave) USING (wave)
), widest AS (
    SELECT event, start_date + step::INT AS widest_date, count(*) AS widest_stations
    FROM (SELECT event, start_date, unnest(range(days)) AS step FROM grouped)
    GROUP BY event, widest_date
    QUALIFY row_number() OVER (PARTITION BY event ORDER BY widest_stations DESC, widest_date) = 1
)
SELECT min(start_date) AS start_date, arg_min(id, wave) AS first_id, max(end_date) AS end_date,
       count(*) AS waves, count(DISTINCT id) AS stations, sum(days)::BIGINT AS station_days,
       sum(excess)::BIGINT AS excess, max(peak) AS peak, widest_date, widest_stations
FROM grouped JOIN widest USING (event)
GROUP BY event, widest_date, widest_stations
