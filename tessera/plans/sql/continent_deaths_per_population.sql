-- Per continent: summed largest cumulative deaths of its locations over their summed population.
WITH loc AS (
  SELECT continent, location,
         CAST(max(CASE WHEN regexp_full_match(trim(total_deaths), '[+-]?[0-9]+')
                       THEN TRY_CAST(trim(total_deaths) AS INTEGER) END) AS BIGINT) AS deaths,
         max(population) AS population
  FROM deaths WHERE continent IS NOT NULL GROUP BY continent, location)
SELECT continent, count(*) AS locations, CAST(sum(deaths) AS BIGINT) AS total_deaths, sum(population) AS population,
       sum(deaths) / NULLIF(sum(population), 0) AS deaths_per_population
FROM loc WHERE deaths IS NOT NULL AND population IS NOT NULL
GROUP BY continent ORDER BY deaths_per_population DESC NULLS LAST, continent
