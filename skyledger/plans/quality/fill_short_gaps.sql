WITH spans AS (
    SELECT *, lead(date) OVER series - date AS span, lead(value) OVER series AS next_value
    FROM readings
    WHERE element IN ('TMIN', 'TMAX')
    WINDOW series AS (PARTITION BY id, element ORDER BY date)
)
SELECT id, element, date, value::DOUBLE AS value, false AS filled FROM spans
UNION ALL
SELECT id, element, date + step::INT, (value * (span - step) + next_value * step) / span, true
FROM spans JOIN range(1, 4) steps(step) ON step < span AND span <= 4
