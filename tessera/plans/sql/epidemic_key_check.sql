-- Location-days occurring more than once in either report table.
SELECT 'deaths' AS source, location, date, count(*) AS n_rows,
       count(DISTINCT (iso_code, continent, location, date, population, total_cases, new_cases,
                       total_deaths, new_deaths)) = 1 AS identical
FROM deaths GROUP BY location, date HAVING count(*) > 1
UNION ALL
SELECT 'vaccinations', location, date, count(*),
       count(DISTINCT (iso_code, continent, location, date, new_vaccinations, total_vaccinations,
                       people_vaccinated)) = 1
FROM vaccinations GROUP BY location, date HAVING count(*) > 1
