-- Case, death and population series per report row.
SELECT location, date, total_cases, total_deaths, population FROM deaths ORDER BY location, date
