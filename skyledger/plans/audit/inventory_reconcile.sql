SELECT id, element, declared_first, declared_last, observed_first, observed_last,
       coalesce(days, 0) AS observed_days,
       CASE WHEN claims IS NULL THEN 'undeclared'
            WHEN days IS NULL THEN 'unobserved'
            WHEN declared_first = observed_first AND declared_last = observed_last THEN 'equal'
            ELSE 'different' END AS status
FROM (SELECT id, element, min(firstyear) AS declared_first, max(lastyear) AS declared_last,
             count(*) AS claims
      FROM inventory GROUP BY ALL)
FULL JOIN (SELECT id, element, min(year(day))::INT AS observed_first,
                  max(year(day))::INT AS observed_last, count(DISTINCT day) AS days
           FROM dated WHERE day IS NOT NULL GROUP BY ALL) USING (id, element)
WHERE id IS NOT NULL AND element IS NOT NULL
