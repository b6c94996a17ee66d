SELECT id, year(if(latitude >= 0, date - INTERVAL 6 MONTH, date))::INT AS winter,
       count(DISTINCT date)::INT AS days,
       (sum(value) FILTER (element = 'SNOW'))::BIGINT AS snowfall,
       (count(*) FILTER (element = 'SNOW' AND value > 0))::INT AS snowfall_days,
       max(value) FILTER (element = 'SNWD') AS deepest,
       (count(*) FILTER (element = 'SNWD' AND value > 0))::INT AS covered_days,
       min(date) FILTER (element = 'SNWD' AND value > 0) AS first_cover,
       max(date) FILTER (element = 'SNWD' AND value > 0) AS last_cover
FROM readings JOIN positions USING (id)
WHERE element IN ('SNOW', 'SNWD') AND value >= 0
GROUP BY id, winter
