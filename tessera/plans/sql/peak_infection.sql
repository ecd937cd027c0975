-- Highest case count and infected share per (location, population).
SELECT location, population, max(total_cases) AS highest_infection_count,
       max(total_cases / NULLIF(population, 0)) AS highest_infection_percentage
FROM deaths GROUP BY location, population
ORDER BY highest_infection_percentage DESC NULLS LAST, location, population NULLS FIRST
