SELECT id, date, element, count(*) AS row_count, count(DISTINCT value) AS distinct_values,
       min(value) AS lowest, max(value) AS highest, count(DISTINCT s_flag) AS sources,
       first(s_flag ORDER BY value DESC, s_flag NULLS LAST) AS highest_source
FROM observations
WHERE q_flag IS NULL AND COLUMNS(['id', 'date', 'element', 'value']) IS NOT NULL
GROUP BY id, date, element
HAVING distinct_values > 1
