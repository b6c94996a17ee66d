SELECT decade, element, s_flag, count(*) AS row_count, count(*) - count(value) AS null_values,
       count(q_flag) AS flagged, count(q_flag) / count(*) AS flagged_share,
       first(q_flag ORDER BY frequency DESC, q_flag) AS top_flag
FROM (SELECT *, file_year // 10 * 10 AS decade,
             count(q_flag) OVER (PARTITION BY file_year // 10, element, s_flag, q_flag) AS frequency
      FROM observations)
GROUP BY decade, element, s_flag
