-- Worldwide totals over all days as one row.
WITH r AS (
  SELECT new_cases,
         CASE WHEN regexp_full_match(trim(new_deaths), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(new_deaths) AS INTEGER) END AS died
  FROM deaths WHERE continent IS NOT NULL)
SELECT sum(new_cases) AS daily_total_cases, CAST(sum(died) AS BIGINT) AS daily_total_deaths,
       CAST(sum(died) AS DOUBLE) / NULLIF(sum(new_cases), 0) AS daily_death_rate
FROM r
