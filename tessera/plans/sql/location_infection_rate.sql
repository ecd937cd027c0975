-- Infected share per report row for locations matching 'port aster', ignoring case.
SELECT location, date, total_cases, population, total_cases / NULLIF(population, 0) AS infection_percentage
FROM deaths WHERE location ILIKE 'port aster' ORDER BY location, date
