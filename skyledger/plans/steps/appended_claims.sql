SELECT element, id AS station_id, firstyear::BIGINT AS first_year, lastyear::BIGINT AS last_year,
       NULL::VARCHAR AS remark
FROM inventory
