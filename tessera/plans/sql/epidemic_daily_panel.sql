-- One numeric row per location and day of either table; the largest value of each column counts.
WITH d AS (
  SELECT location, date, max(continent) AS continent,
         max(population) FILTER (NOT isnan(population)) AS population,
         max(total_cases) FILTER (NOT isnan(total_cases)) AS total_cases,
         max(new_cases) FILTER (NOT isnan(new_cases)) AS new_cases,
         max(try_cast(nullif(regexp_extract(trim(total_deaths, ' '), '^([+-]?[0-9]+)(\.0*)?$', 1), '') AS BIGINT)) AS total_deaths,
         max(try_cast(nullif(regexp_extract(trim(new_deaths, ' '), '^([+-]?[0-9]+)(\.0*)?$', 1), '') AS BIGINT)) AS new_deaths
  FROM deaths GROUP BY location, date),
v AS (
  SELECT location, date, max(continent) AS continent,
         max(try_cast(nullif(regexp_extract(trim(new_vaccinations, ' '), '^([+-]?[0-9]+)(\.0*)?$', 1), '') AS BIGINT)) AS new_vaccinations,
         max(try_cast(nullif(regexp_extract(trim(total_vaccinations, ' '), '^([+-]?[0-9]+)(\.0*)?$', 1), '') AS BIGINT)) AS total_vaccinations,
         max(people_vaccinated) AS people_vaccinated
  FROM vaccinations GROUP BY location, date)
SELECT location, date, greatest(d.continent, v.continent) AS continent, population, total_cases, new_cases,
       total_deaths, new_deaths, new_vaccinations, total_vaccinations, people_vaccinated
FROM d FULL JOIN v USING (location, date)
WHERE coalesce(d.continent, v.continent) IS NOT NULL
