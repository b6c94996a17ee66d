-- Relations on which the reports' SQL definitions build. Blank lines separate them, and each
-- may use those above it.

-- Observations with their calendar day, or null if they have none.
dated AS (
    SELECT *,
           CASE WHEN date BETWEEN 17500101 AND 20231017
                THEN try_strptime(date::VARCHAR, '%Y%m%d')::DATE END AS day
    FROM observations
)

-- The largest unflagged value per station, day and element, across files.
readings AS (
    SELECT id, day AS date, element, max(value) AS value
    FROM dated
    WHERE id IS NOT NULL AND day IS NOT NULL AND value IS NOT NULL AND q_flag IS NULL
    GROUP BY id, day, element
)

-- A station-day's temperatures as reported.
reported AS (
    SELECT id, date,
           max(value) FILTER (element = 'TMIN') AS tmin,
           max(value) FILTER (element = 'TMAX') AS tmax,
           max(value) FILTER (element = 'TAVG') AS tavg
    FROM readings
    WHERE element IN ('TMIN', 'TMAX', 'TAVG')
    GROUP BY id, date
)

-- The same with missing temperatures filled in.
filled AS (
    SELECT id, date,
           coalesce(r.tmin, r.tavg, r.tmax) AS tmin,
           coalesce(r.tmax, r.tavg, r.tmin) AS tmax,
           coalesce(r.tavg, trunc((r.tmin::BIGINT + r.tmax) / 2)::INT, r.tmin, r.tmax) AS tavg
    FROM reported r
)

-- Daily means from the readings that a thermometer could show.
plausible_means AS (
    SELECT id, date, coalesce(max(value) FILTER (element = 'TAVG'), trunc(avg(value))::INT) AS tavg
    FROM readings
    WHERE element IN ('TMIN', 'TMAX', 'TAVG') AND value BETWEEN -900 AND 600
    GROUP BY id, date
)

-- Means of the months with at least twenty days.
monthly AS (
    SELECT id, date_trunc('month', date)::DATE AS month_start, avg(tavg) AS mean_tavg
    FROM filled
    GROUP BY ALL
    HAVING count(*) >= 20
)

-- Monthly means less the station's normal of 1991 to 2020.
anomalies AS (
    SELECT *,
           mean_tavg - avg(mean_tavg) FILTER (year(month_start) BETWEEN 1991 AND 2020)
                       OVER (PARTITION BY id, month(month_start)) AS anomaly
    FROM monthly
)

-- Filled temperatures per file, station and day.
file_days AS (
    SELECT file_year, id, date, day, low, mean, high,
           coalesce(low, mean, high) AS tmin,
           coalesce(high, mean, low) AS tmax,
           coalesce(mean, trunc((low::BIGINT + high) / 2)::INT, low, high) AS tavg
    FROM (SELECT file_year, id, date, day,
                 max(value) FILTER (element = 'TMIN') AS low,
                 max(value) FILTER (element = 'TAVG') AS mean,
                 max(value) FILTER (element = 'TMAX') AS high
          FROM dated
          WHERE q_flag IS NULL AND element IN ('TMIN', 'TMAX', 'TAVG')
          GROUP BY ALL)
)

-- Each station row with each country row that its id begins with.
members AS (
    SELECT s.*, c.name AS country FROM stations s JOIN countries c ON c.code = left(s.id, 2)
)

-- One row per fact, with its station's attributes.
facts AS (
    SELECT * FROM file_days JOIN members USING (id) WHERE day IS NOT NULL AND tavg IS NOT NULL
)

-- The flat view.
flat AS (
    SELECT file_year::VARCHAR AS year, day AS date, (day - DATE '1970-01-01') * 86400 AS epoch,
           year(day)::INT AS year_actual, dayofyear(day)::INT AS day_of_year,
           month(day)::INT AS month_actual, quarter(day)::INT AS quarter_actual,
           id AS station_id, latitude, longitude, elevation, name, country, tmin, tmax, tavg
    FROM facts
)

-- The rows of the flat view that fit the mart, in its types.
mart AS (
    SELECT year::SMALLINT AS year, strftime(date, '%Y-%m-%d') AS date, epoch,
           COLUMNS(['year_actual', 'day_of_year'])::SMALLINT,
           COLUMNS(['month_actual', 'quarter_actual'])::TINYINT,
           station_id, COLUMNS(['latitude', 'longitude', 'elevation'])::FLOAT, name, country,
           COLUMNS(['tmin', 'tmax', 'tavg'])::SMALLINT
    FROM flat
    WHERE least(tmin, tmax, tavg) >= -32768 AND greatest(tmin, tmax, tavg) <= 32767
)

-- The mart with zero and empty text for null.
mart_without_nulls AS (
    SELECT * REPLACE (coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude,
                      coalesce(elevation, 0) AS elevation, coalesce(name, '') AS name,
                      coalesce(country, '') AS country)
    FROM mart
)

-- The validity columns of a first load.
first_version AS (
    SELECT DATE '1700-01-01' AS start_ts, DATE '2199-12-31' AS end_ts, true AS is_current,
           1 AS version
)

-- Station rows numbered in the order of their columns.
numbered_stations AS (
    SELECT row_number() OVER (ORDER BY s.id NULLS FIRST, latitude NULLS FIRST,
                              longitude NULLS FIRST, elevation NULLS FIRST, state NULLS FIRST,
                              name NULLS FIRST, gsn_flag NULLS FIRST, hcn_crn_flag NULLS FIRST,
                              wmo_id NULLS FIRST)::INT AS id,
           s.id AS station_id, * EXCLUDE (id)
    FROM stations s
)

-- Each id's smallest possible position.
positions AS (
    SELECT id, latitude, longitude
    FROM stations
    WHERE id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY latitude, longitude) = 1
)

-- The distance between every two positioned ids, by brute force.
distances AS (
    SELECT a.id, b.id AS other_id,
           round(2 * 6371000 * asin(sqrt(least(1,
               sin(radians(b.latitude - a.latitude) / 2) ^ 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * sin(radians(b.longitude - a.longitude) / 2) ^ 2))))::BIGINT AS distance_m
    FROM positions a JOIN positions b ON a.id <> b.id
)

-- The last-issued change of each reading.
winners AS (
    SELECT *
    FROM observation_changes
    WHERE id IS NOT NULL AND date IS NOT NULL AND element IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_year, id, date, element
                               ORDER BY issued_at DESC, change_id DESC) = 1
)

-- Every state in which a station was reported, one per day at most.
station_states AS (
    SELECT DATE '1700-01-01' AS start_ts, *
    FROM stations
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY latitude, longitude, elevation, state,
                               name, gsn_flag, hcn_crn_flag, wmo_id) = 1
    UNION ALL
    SELECT * EXCLUDE (change_id)
    FROM station_changes
    WHERE id IS NOT NULL AND effective_date BETWEEN '1700-01-02' AND '2199-12-31'
    QUALIFY row_number() OVER (PARTITION BY id, effective_date ORDER BY change_id DESC) = 1
)

-- The states that differ from the one before, as versions.
versions AS (
    SELECT id AS station_id, * EXCLUDE (id, start_ts), start_ts,
           coalesce(lead(start_ts) OVER in_time - 1, DATE '2199-12-31') AS end_ts,
           lead(start_ts) OVER in_time IS NULL AS is_current,
           (row_number() OVER in_time)::INT AS version
    FROM (SELECT * EXCLUDE (whole)
          FROM (SELECT *, (latitude, longitude, elevation, state, name, gsn_flag, hcn_crn_flag,
                           wmo_id) AS whole
                FROM station_states)
          QUALIFY whole IS DISTINCT FROM lag(whole) OVER (PARTITION BY id ORDER BY start_ts))
    WINDOW in_time AS (PARTITION BY id ORDER BY start_ts)
)

-- Every delivered line with its unquoted fields.
split_lines AS (
    SELECT *,
           (length(line) - length(replace(line, '"', ''))) % 2 = 1 AS open_quote,
           [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE nullif(f, '') END
            FOR f IN regexp_extract_all(line || ',', '((?:[^,"]|"[^"]*")*),', 1)] AS field
    FROM (SELECT true AS yearly, * FROM observation_lines
          UNION ALL SELECT false, * FROM metadata_lines
          UNION ALL SELECT false, * FROM code_lines)
)

-- The same, with what each field could be taken for.
examined_lines AS (
    SELECT *,
           [coalesce(length(rtrim(f, ' ')), 0) FOR f IN field] AS width,
           [f IS NULL OR (regexp_full_match(f, ' *[+-]?\d+ *') AND TRY_CAST(f AS INT) IS NOT NULL)
            FOR f IN field] AS whole,
           [f IS NULL OR (regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                          AND coalesce(isfinite(TRY_CAST(f AS DOUBLE)), false))
            FOR f IN field] AS numeric
    FROM split_lines
)

-- Observation lines, typed, with the reason for which a load refuses them.
judged_lines AS (
    SELECT file_name, line,
           CASE WHEN open_quote THEN 'quote'
                WHEN len(field) <> 8 THEN 'field_count'
                WHEN NOT (whole[2] AND whole[4]) THEN 'number'
                WHEN width[1] > 11 OR width[3] > 4 OR list_max(width[5:7]) > 1 OR width[8] > 4
                THEN 'width' END AS reason,
           rtrim(field[1], ' ') AS id, TRY_CAST(field[2] AS INT) AS date,
           rtrim(field[3], ' ') AS element, TRY_CAST(field[4] AS INT) AS value,
           rtrim(field[5], ' ') AS m_flag, rtrim(field[6], ' ') AS q_flag,
           rtrim(field[7], ' ') AS s_flag, rtrim(field[8], ' ') AS obs_time
    FROM examined_lines
    WHERE yearly
)

-- The years for which the archive has a file.
archive_years AS (
    SELECT unnest([1750] || range(1763, 2022))::INT AS file_year
)

-- The good lines of those years.
staged_lines AS (
    SELECT * EXCLUDE (file_name, line, reason)
    FROM judged_lines JOIN archive_years ON file_name = file_year || '.csv'
    WHERE reason IS NULL
)

-- The good lines of the station file.
station_lines AS (
    SELECT rtrim(field[1], ' ') AS id, TRY_CAST(field[2] AS DOUBLE) AS latitude,
           TRY_CAST(field[3] AS DOUBLE) AS longitude, TRY_CAST(field[4] AS DOUBLE) AS elevation,
           rtrim(field[5], ' ') AS state, left(field[6], 255) AS name,
           rtrim(field[7], ' ') AS gsn_flag, rtrim(field[8], ' ') AS hcn_crn_flag,
           rtrim(field[9], ' ') AS wmo_id
    FROM examined_lines
    WHERE NOT yearly AND file_name = 'stations.csv' AND NOT open_quote AND len(field) = 9
      AND numeric[2] AND numeric[3] AND numeric[4] AND width[1] <= 11 AND width[5] <= 2
      AND width[6] <= 255 AND width[7] <= 3 AND width[8] <= 3 AND width[9] <= 5
)

-- The good lines of all four metadata files.
metadata_rows AS (
    SELECT file_name, id, code, latitude, longitude, elevation, state, name, gsn_flag, hcn_crn_flag,
           wmo_id, element, firstyear, lastyear
    FROM (
        SELECT 'stations.csv' AS file_name, * FROM station_lines
        UNION ALL BY NAME
        SELECT file_name, rtrim(field[1], ' ') AS id, TRY_CAST(field[2] AS DOUBLE) AS latitude,
               TRY_CAST(field[3] AS DOUBLE) AS longitude, rtrim(field[4], ' ') AS element,
               TRY_CAST(field[5] AS INT) AS firstyear, TRY_CAST(field[6] AS INT) AS lastyear
        FROM examined_lines
        WHERE NOT yearly AND file_name = 'inventory.csv' AND NOT open_quote AND len(field) = 6
          AND numeric[2] AND numeric[3] AND whole[5] AND whole[6]
          AND width[1] <= 11 AND width[4] <= 4
        UNION ALL BY NAME
        SELECT file_name, rtrim(field[1], ' ') AS code, left(field[2], 50) AS name
        FROM examined_lines
        WHERE NOT yearly AND file_name IN ('states.csv', 'countries.csv') AND NOT open_quote
          AND len(field) = 2 AND width[1] <= 2 AND width[2] <= 50
    )
)
