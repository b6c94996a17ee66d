SELECT DISTINCT id, element, file_year FROM observations
