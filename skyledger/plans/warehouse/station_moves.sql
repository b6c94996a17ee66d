WITH placed AS (
    SELECT station_id, start_ts, radians(latitude) AS north, radians(longitude) AS east
    FROM versions
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), sideways AS (
    SELECT new.station_id, new.start_ts,
           round(2 * 6371000 * asin(sqrt(least(1,
               sin((new.north - old.north) / 2) ^ 2
               + cos(old.north) * cos(new.north) * sin((new.east - old.east) / 2) ^ 2
           ))))::BIGINT AS distance_m
    FROM placed new
    ASOF JOIN placed old ON new.station_id = old.station_id AND new.start_ts > old.start_ts
), upward AS (
    SELECT station_id, start_ts,
           elevation - lag(elevation) OVER (PARTITION BY station_id ORDER BY start_ts) AS rise_m
    FROM versions
    WHERE elevation BETWEEN -500 AND 9000
)
SELECT station_id AS id, start_ts AS moved_on, distance_m, rise_m
FROM sideways FULL JOIN upward USING (station_id, start_ts)
WHERE distance_m > 0 OR rise_m <> 0
