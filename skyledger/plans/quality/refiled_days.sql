SELECT id, day AS date, count(*)::INT AS files, min(file_year) AS first_file_year,
       max(file_year) AS last_file_year, min(tavg) AS lowest_tavg, max(tavg) AS highest_tavg
FROM file_days
WHERE id IS NOT NULL AND day IS NOT NULL AND tavg IS NOT NULL
GROUP BY id, day
HAVING files > 1
