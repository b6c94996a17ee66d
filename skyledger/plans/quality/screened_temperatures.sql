WITH checked AS (
    SELECT *,
           EXISTS (FROM {temperature_consistency} f WHERE f.id = r.id AND f.date = r.date)
               AS inconsistent,
           EXISTS (FROM {stuck_sensor_runs} f WHERE f.id = r.id AND f.element = r.element
                   AND r.date BETWEEN start_date AND end_date) AS stuck,
           EXISTS (FROM {copied_months} f WHERE f.id = r.id AND f.element = r.element
                   AND month_start = date_trunc('month', r.date)) AS copied,
           EXISTS (FROM {neighbour_outliers} f WHERE f.id = r.id AND f.element = r.element
                   AND f.date = r.date) AS outlier
    FROM readings r
    WHERE element IN ('TMIN', 'TMAX', 'TAVG')
), remaining AS (
    SELECT id, date, max(value) FILTER (element = 'TMIN' AND NOT fails) AS low,
           max(value) FILTER (element = 'TAVG' AND NOT fails) AS mean,
           max(value) FILTER (element = 'TMAX' AND NOT fails) AS high,
           count_if(fails)::INT AS withheld,
           bool_or(COLUMNS(['inconsistent', 'stuck', 'copied', 'outlier']))
    FROM (SELECT *, inconsistent OR stuck OR copied OR outlier AS fails FROM checked)
    GROUP BY id, date
)
SELECT id, date, coalesce(low, mean, high) AS tmin, coalesce(high, mean, low) AS tmax,
       coalesce(mean, trunc((low::BIGINT + high) / 2)::INT, low, high) AS tavg,
       withheld, inconsistent, stuck, copied, outlier
FROM remaining
