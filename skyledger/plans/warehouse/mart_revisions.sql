SELECT DISTINCT year, station_id, date,
       CASE WHEN o.epoch IS NULL THEN 'added' WHEN n.epoch IS NULL THEN 'removed'
            ELSE 'revised' END AS change,
       o.tmin AS old_tmin, o.tmax AS old_tmax, o.tavg AS old_tavg,
       n.tmin AS new_tmin, n.tmax AS new_tmax, n.tavg AS new_tavg
FROM {flat_temperatures} o FULL JOIN {corrected_mart} n USING (year, station_id, date)
WHERE (o.tmin, o.tmax, o.tavg) IS DISTINCT FROM (n.tmin, n.tmax, n.tavg)
