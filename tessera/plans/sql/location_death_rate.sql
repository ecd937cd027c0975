-- Death share per report row for locations matching 'port aster', ignoring case.
SELECT location, date, total_cases, total_deaths,
       TRY_CAST(trim(total_deaths) AS DOUBLE) / NULLIF(total_cases, 0) AS death_rate
FROM deaths WHERE location ILIKE 'port aster' ORDER BY location, date
