SELECT file_year, fate, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY file_year) AS share
FROM (
    SELECT file_year,
           CASE WHEN element IS NULL OR element NOT IN ('TMIN', 'TMAX', 'TAVG') THEN 'other_element'
                WHEN q_flag IS NOT NULL THEN 'flagged'
                WHEN NOT EXISTS (FROM stations s WHERE s.id = d.id) THEN 'unknown_station'
                WHEN NOT EXISTS (FROM countries WHERE code = left(d.id, 2)) THEN 'unknown_country'
                WHEN day IS NULL THEN 'bad_date'
                WHEN value IS NULL THEN 'null_value'
                WHEN place = 1 THEN 'used'
                ELSE 'superseded' END AS fate
    FROM (SELECT *, row_number() OVER (PARTITION BY file_year, id, date, element, q_flag
                                       ORDER BY value DESC NULLS LAST) AS place
          FROM dated) d
)
GROUP BY file_year, fate
