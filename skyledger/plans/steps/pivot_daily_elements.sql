SELECT *
FROM (SELECT file_year, id, date, lower(element) AS name, value
      FROM observations
      WHERE q_flag IS NULL AND element IN ('TMIN', 'TMAX', 'TAVG', 'PRCP', 'SNOW', 'SNWD'))
PIVOT (max(value) FOR name IN ('tmin', 'tmax', 'tavg', 'prcp', 'snow', 'snwd'))
