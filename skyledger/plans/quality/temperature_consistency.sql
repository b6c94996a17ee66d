SELECT id, date, rule, tmin, tmax, tavg
FROM reported
JOIN (
    SELECT id, date, 'inverted' AS rule FROM reported WHERE tmin > tmax
    UNION SELECT id, date, 'mean_outside' FROM reported WHERE tavg < tmin OR tavg > tmax
    UNION SELECT id, date, 'out_of_range' FROM reported
          WHERE least(tmin, tmax, tavg) < -900 OR greatest(tmin, tmax, tavg) > 600
    UNION SELECT r.id, r.date, 'spike'
          FROM readings r
          JOIN readings b ON (b.id, b.element, b.date) = (r.id, r.element, r.date - 1)
          JOIN readings a ON (a.id, a.element, a.date) = (r.id, r.element, r.date + 1)
          WHERE r.element IN ('TMIN', 'TMAX', 'TAVG')
            AND (r.value::BIGINT - greatest(b.value, a.value) > 250
                 OR least(b.value, a.value) - r.value::BIGINT > 250)
) USING (id, date)
