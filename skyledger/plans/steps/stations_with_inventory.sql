SELECT id, name, element, firstyear, lastyear FROM stations LEFT JOIN inventory USING (id)
