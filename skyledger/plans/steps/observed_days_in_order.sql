SELECT DISTINCT date FROM dated WHERE day IS NOT NULL ORDER BY date
