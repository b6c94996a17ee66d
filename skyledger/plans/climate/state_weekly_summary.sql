SELECT state, state_name, date_trunc('week', date)::DATE AS week_start,
       isoyear(date)::INT AS iso_year, week(date)::INT AS week_of_year,
       count(DISTINCT id) AS stations, count(*) AS station_days, avg(tavg) AS mean_tavg
FROM filled
JOIN (SELECT id, state, min(states.name) AS state_name
      FROM stations JOIN states ON code = state
      GROUP BY ALL) USING (id)
GROUP BY ALL
