WITH steps AS (
    SELECT today.id, today.date, today.tavg::BIGINT - yesterday.tavg AS step
    FROM filled today
    JOIN filled yesterday ON yesterday.id = today.id AND yesterday.date + 1 = today.date
)
SELECT a.id AS id_a, b.id AS id_b, distance_m, count(*)::INT AS common_days,
       CASE WHEN min(a.step) < max(a.step) AND min(b.step) < max(b.step)
            THEN corr(a.step, b.step) END AS correlation
FROM distances d
JOIN steps a ON a.id = d.id
JOIN steps b ON b.id = d.other_id AND b.date = a.date
WHERE d.id < d.other_id AND distance_m <= 50000
GROUP BY a.id, b.id, distance_m
HAVING common_days >= 30
