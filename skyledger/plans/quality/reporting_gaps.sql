SELECT id, previous + 1 AS gap_start, date - 1 AS gap_end,
       (date - previous - 1)::INT AS missing_days
FROM (SELECT id, date, lag(date) OVER (PARTITION BY id ORDER BY date) AS previous FROM reported)
WHERE date - previous > 1
