WITH maxima AS (
    SELECT *, month(date) AS month FROM readings WHERE element = 'TMAX'
), thresholds AS (
    SELECT id, month, list(value ORDER BY value)[(9 * count(*) + 9) // 10] AS threshold
    FROM maxima
    GROUP BY id, month
)
SELECT id, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days,
       max(value) AS peak, sum(value::BIGINT - threshold)::BIGINT AS excess
FROM (SELECT *, date - (row_number() OVER (PARTITION BY id ORDER BY date))::INT AS run
      FROM maxima JOIN thresholds USING (id, month)
      WHERE value > threshold)
GROUP BY id, run
HAVING days >= 3
