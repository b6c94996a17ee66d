SELECT spine.day AS date, count(dated.day) AS row_count
FROM (SELECT unnest(generate_series(DATE '1750-01-01', DATE '2023-10-17', INTERVAL 1 DAY))::DATE
             AS day) spine
LEFT JOIN dated ON dated.day = spine.day
GROUP BY spine.day
