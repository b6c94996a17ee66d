SELECT now.*, now.mean_tavg - earlier.mean_tavg AS yearly_change
FROM anomalies now
LEFT JOIN monthly earlier
       ON earlier.id = now.id AND earlier.month_start + INTERVAL 1 YEAR = now.month_start
