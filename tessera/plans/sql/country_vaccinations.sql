-- Vaccination reports of real locations, by location and date.
SELECT * FROM vaccinations WHERE continent IS NOT NULL ORDER BY location, date
