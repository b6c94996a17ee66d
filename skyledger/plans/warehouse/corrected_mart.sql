WITH merged AS {merge_observation_changes}
SELECT *, year IN (SELECT file_year FROM winners) AS republished FROM {flat_temperatures of merged}
