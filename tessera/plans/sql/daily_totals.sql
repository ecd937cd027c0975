-- Worldwide new cases, new deaths and death share per day over real locations.
WITH r AS (
  SELECT date, new_cases,
         CASE WHEN regexp_full_match(trim(new_deaths), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(new_deaths) AS INTEGER) END AS died
  FROM deaths WHERE continent IS NOT NULL)
SELECT date, sum(new_cases) AS daily_total_cases, CAST(sum(died) AS BIGINT) AS daily_total_deaths,
       CAST(sum(died) AS DOUBLE) / NULLIF(sum(new_cases), 0) AS daily_death_rate
FROM r GROUP BY date ORDER BY date
