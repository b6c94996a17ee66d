SELECT id AS station_id, date, element, value::BIGINT AS value, m_flag, q_flag, s_flag, obs_time,
       file_year::VARCHAR AS year
FROM observations
UNION ALL
SELECT id, date, element, value, NULL, q_flag, NULL, NULL, file_year::VARCHAR
FROM (SELECT DISTINCT * FROM observation_changes WHERE change_type = 'insert')
