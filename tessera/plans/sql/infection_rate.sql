-- Infected share of population per report row.
SELECT location, date, total_cases, population, total_cases / NULLIF(population, 0) AS infection_percentage
FROM deaths ORDER BY location, date
