WITH merged AS (
    SELECT * FROM observations ANTI JOIN winners USING (file_year, id, date, element)
    UNION ALL
    SELECT * EXCLUDE (change_id, issued_at, change_type) FROM winners WHERE change_type <> 'delete'
), kept AS (
    SELECT *
    FROM (SELECT row_number() OVER (ORDER BY file_year, date, id) AS number, * FROM facts)
    ANTI JOIN winners USING (file_year)
), redone AS (
    SELECT file_year, id, date,
           max(value) FILTER (element = 'TMIN') AS low,
           max(value) FILTER (element = 'TAVG') AS mean,
           max(value) FILTER (element = 'TMAX') AS high
    FROM merged SEMI JOIN winners USING (file_year)
    WHERE q_flag IS NULL AND date BETWEEN 17500101 AND 20231017
      AND try_strptime(date::VARCHAR, '%Y%m%d') IS NOT NULL
    GROUP BY ALL
)
SELECT number AS id, kept.id AS station_code, file_year::VARCHAR AS year, date, tmin, tmax, tavg,
       false AS reloaded
FROM kept
UNION ALL
SELECT (SELECT coalesce(max(number), 0) FROM kept)
       + row_number() OVER (ORDER BY file_year, date, id),
       id, file_year::VARCHAR, date, coalesce(low, mean, high), coalesce(high, mean, low),
       coalesce(mean, trunc((low::BIGINT + high) / 2)::INT, low, high), true
FROM redone JOIN members USING (id)
WHERE coalesce(low, mean, high) IS NOT NULL
