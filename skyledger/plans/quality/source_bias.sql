WITH claims AS (
    SELECT id, day, element, s_flag, max(value) AS value
    FROM dated
    WHERE q_flag IS NULL AND value IS NOT NULL
    GROUP BY ALL
)
SELECT s_flag, element, count(*) AS shared_readings, avg(excess) AS mean_excess,
       avg(abs(excess)) AS mean_distance, count(*) FILTER (won) AS conflicts_won
FROM (SELECT own.s_flag, element, own.value - avg(other.value) AS excess,
             own.value >= max(other.value) AND own.value > min(other.value) AS won
      FROM claims own JOIN claims other USING (id, day, element)
      WHERE own.s_flag <> other.s_flag
      GROUP BY id, day, element, own.s_flag, own.value)
GROUP BY s_flag, element
