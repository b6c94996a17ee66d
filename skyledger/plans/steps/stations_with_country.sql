SELECT s.*, c.name AS country FROM stations s LEFT JOIN countries c ON c.code = left(s.id, 2)
