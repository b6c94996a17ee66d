WITH rain AS (
    SELECT id, year(date)::INT AS year_actual, value,
           CASE WHEN count(*) OVER five = 5 THEN sum(value) OVER five END AS five_days,
           date - (row_number() OVER (PARTITION BY id, value < 10 ORDER BY date))::INT AS spell
    FROM readings
    WHERE element = 'PRCP' AND value >= 0
    WINDOW five AS (PARTITION BY id, year(date) ORDER BY date RANGE INTERVAL 4 DAY PRECEDING)
)
SELECT id, year_actual, count(*)::INT AS days, sum(value)::BIGINT AS total,
       (count(*) FILTER (value >= 10))::INT AS wet_days, max(value) AS max_day,
       max(five_days)::BIGINT AS max_five_days, max(dry_days)::INT AS longest_dry_spell
FROM (SELECT *, count(*) FILTER (value < 10) OVER (PARTITION BY id, year_actual, spell) AS dry_days
      FROM rain)
GROUP BY id, year_actual
