WITH old_countries AS (
    SELECT row_number() OVER (ORDER BY code NULLS FIRST, name NULLS FIRST) AS country_id, *
    FROM countries
), named AS (
    SELECT code, min(name) AS name
    FROM metadata_rows
    WHERE file_name = 'countries.csv' AND code IS NOT NULL
    GROUP BY code
), new_countries AS (
    SELECT country_id, o.code, if(n.code IS NULL, o.name, n.name) AS country
    FROM old_countries o LEFT JOIN named n ON n.code = o.code
    UNION ALL
    SELECT (SELECT count(*) FROM countries) + row_number() OVER (ORDER BY code), code, name
    FROM named ANTI JOIN countries USING (code)
), old_stations AS (
    SELECT * EXCLUDE (country, start_ts, end_ts, is_current, version)
    FROM {dim_stations}
    WHERE id > 0
), latest AS (
    SELECT id AS station_id, * EXCLUDE (id, change_id, effective_date)
    FROM station_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY effective_date DESC, change_id DESC) = 1
), new_stations AS (
    SELECT *, false AS added FROM old_stations ANTI JOIN latest USING (station_id)
    UNION ALL BY NAME
    SELECT id, country_id, latest.*, false AS added FROM old_stations JOIN latest USING (station_id)
    UNION ALL BY NAME
    SELECT (SELECT count(*) FROM old_stations)
           + row_number() OVER (ORDER BY station_id, country_id) AS id,
           country_id, latest.*, true AS added
    FROM latest
    ANTI JOIN old_stations USING (station_id)
    JOIN new_countries ON code = left(station_id, 2)
), totals AS (
    SELECT id AS station_id, count(tavg) AS days, sum(tavg) AS total
    FROM file_days
    WHERE day IS NOT NULL
    GROUP BY id
)
SELECT id::INT AS id, station_id, country_id::INT AS country_id, country,
       s.* EXCLUDE (id, station_id, country_id),
       coalesce(days, 0) AS facts, coalesce(total, 0)::BIGINT AS tavg_sum
FROM new_stations s JOIN new_countries USING (country_id) LEFT JOIN totals USING (station_id)
