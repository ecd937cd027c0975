-- Deaths as a share of cases per report row; deaths text read leniently as a number.
SELECT location, date, total_cases, total_deaths,
       TRY_CAST(trim(total_deaths) AS DOUBLE) / NULLIF(total_cases, 0) AS death_rate
FROM deaths ORDER BY location, date
