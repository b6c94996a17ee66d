SELECT id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM observations
WHERE id IS NOT NULL
GROUP BY id
QUALIFY estimated_rows * 200 >= total_rows
