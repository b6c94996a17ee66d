SELECT *
FROM (
    SELECT r.id, r.element, r.date, r.value,
           if(r.element = 'TMAX', max(e.value), min(e.value)) AS previous_record,
           first(e.date ORDER BY if(e.element = 'TMAX', -1, 1) * e.value::BIGINT, e.date)
               AS previous_date,
           count(*)::INT AS earlier_years
    FROM readings r
    JOIN readings e ON e.id = r.id AND e.element = r.element AND month(e.date) = month(r.date)
                   AND day(e.date) = day(r.date) AND e.date < r.date
    WHERE r.element IN ('TMIN', 'TMAX')
    GROUP BY r.id, r.element, r.date, r.value
)
WHERE if(element = 'TMAX', value > previous_record, value < previous_record)
