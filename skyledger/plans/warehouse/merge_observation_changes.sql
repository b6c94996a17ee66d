SELECT * FROM observations ANTI JOIN winners USING (file_year, id, date, element)
UNION ALL
SELECT * EXCLUDE (change_id, issued_at, change_type) FROM winners WHERE change_type <> 'delete'
