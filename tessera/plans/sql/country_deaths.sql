-- Death reports of real locations, by location and date.
SELECT * FROM deaths WHERE continent IS NOT NULL ORDER BY location, date
