WITH totals AS (
    SELECT id, date_trunc('month', date)::DATE AS month_start, count(*) AS days, sum(value) AS total
    FROM readings
    WHERE element = 'PRCP' AND value >= 0
    GROUP BY ALL
    HAVING days >= 20
), runs AS (
    SELECT last.id, last.month_start, sum(part.total) / sum(part.days) AS daily_mean
    FROM totals last
    JOIN totals part ON part.id = last.id
                    AND date_diff('month', part.month_start, last.month_start) BETWEEN 0 AND 2
    GROUP BY ALL
    HAVING count(*) = 3
)
SELECT run.*, count(*)::INT AS years,
       50 * sum(1 + sign(run.daily_mean - other.daily_mean)) / count(*) AS percentile,
       CASE WHEN percentile <= 5 THEN 'extreme' WHEN percentile <= 10 THEN 'severe'
            WHEN percentile <= 20 THEN 'moderate' END AS drought
FROM runs run
JOIN runs other ON other.id = run.id AND month(other.month_start) = month(run.month_start)
GROUP BY run.id, run.month_start, run.daily_mean
HAVING years >= 5
