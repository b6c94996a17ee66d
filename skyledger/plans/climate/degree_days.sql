SELECT *, (sum(heating) OVER so_far)::BIGINT AS heating_to_date,
       (sum(cooling) OVER so_far)::BIGINT AS cooling_to_date,
       (sum(growing) OVER so_far)::BIGINT AS growing_to_date
FROM (SELECT id, date_trunc('month', date)::DATE AS month_start, count(*)::INT AS days,
             sum(greatest(180 - tavg::BIGINT, 0))::BIGINT AS heating,
             sum(greatest(tavg::BIGINT - 180, 0))::BIGINT AS cooling,
             sum(greatest(tavg::BIGINT - 100, 0))::BIGINT AS growing
      FROM filled
      GROUP BY ALL)
WINDOW so_far AS (PARTITION BY id, year(month_start) ORDER BY month_start)
