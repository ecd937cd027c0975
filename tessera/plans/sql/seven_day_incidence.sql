-- New cases of the last seven calendar days per 100,000 people, per real location and day.
WITH daily AS (
  SELECT location, date, max(new_cases) FILTER (NOT isnan(new_cases)) AS new_cases,
         max(population) FILTER (NOT isnan(population)) AS population
  FROM deaths WHERE continent IS NOT NULL GROUP BY location, date)
SELECT d.location, d.date, any_value(d.population) AS population, sum(p.new_cases) AS cases_7d,
       sum(p.new_cases) * 100000 / nullif(any_value(d.population), 0) AS incidence
FROM daily d JOIN daily p ON p.location = d.location AND p.date BETWEEN d.date - 6 AND d.date
GROUP BY d.location, d.date
