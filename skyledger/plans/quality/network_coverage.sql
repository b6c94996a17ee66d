WITH years AS (
    SELECT DISTINCT id, element, year::INT AS year
    FROM inventory JOIN range(1750, 2022) calendar(year) ON year BETWEEN firstyear AND lastyear
    WHERE id IS NOT NULL AND element IS NOT NULL
)
SELECT left(y.id, 2) AS country_code, y.element, y.year, count(*) AS active,
       count(*) - count(b.id) AS opened, count(*) - count(a.id) AS closed
FROM years y
LEFT JOIN years b ON (b.id, b.element, b.year) = (y.id, y.element, y.year - 1)
LEFT JOIN years a ON (a.id, a.element, a.year) = (y.id, y.element, y.year + 1)
GROUP BY ALL
