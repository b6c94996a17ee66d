WITH RECURSIVE links AS (
    SELECT id, other_id FROM distances WHERE distance_m <= 1000
    UNION
    SELECT a.id, b.id
    FROM stations a JOIN stations b USING (wmo_id)
    WHERE wmo_id <> '' AND a.id <> b.id
), reached AS (
    SELECT id, id AS other_id FROM stations WHERE id IS NOT NULL
    UNION
    SELECT reached.id, links.other_id FROM reached JOIN links ON links.id = reached.other_id
)
SELECT id, min(other_id) AS group_id, count(DISTINCT other_id) AS group_size
FROM reached
GROUP BY id
