SELECT r.id, r.date, r.element, r.value, count(*) AS peers, median(p.value::DOUBLE) AS peer_median,
       r.value - peer_median AS deviation
FROM readings r
JOIN distances d ON d.id = r.id AND distance_m <= 50000
JOIN readings p ON p.id = d.other_id AND p.date = r.date AND p.element = r.element
WHERE r.element IN ('TMIN', 'TMAX')
GROUP BY r.id, r.date, r.element, r.value
HAVING peers >= 2 AND abs(deviation) > 100
