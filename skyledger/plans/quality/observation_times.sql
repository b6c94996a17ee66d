SELECT *, lag(obs_time) OVER in_time AS previous_time,
       lag(month_start) OVER in_time AS previous_month
FROM (SELECT id, date_trunc('month', day)::DATE AS month_start, obs_time
      FROM dated
      WHERE id IS NOT NULL AND day IS NOT NULL AND value IS NOT NULL AND q_flag IS NULL
        AND element IN ('TMIN', 'TMAX')
        AND regexp_full_match(obs_time, '\d\d[0-5]\d') AND obs_time <= '2400'
      GROUP BY id, month_start, obs_time
      QUALIFY row_number() OVER (PARTITION BY id, month_start
                                 ORDER BY count(DISTINCT day) DESC, obs_time) = 1)
WINDOW in_time AS (PARTITION BY id ORDER BY month_start)
QUALIFY obs_time IS DISTINCT FROM previous_time
