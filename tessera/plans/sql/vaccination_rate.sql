-- Daily doses as a share of population for every joined (death, vaccination) report pair.
SELECT d.location, d.date, d.population, v.new_vaccinations,
       TRY_CAST(trim(v.new_vaccinations) AS DOUBLE) / NULLIF(d.population, 0) AS vaccination_rate
FROM deaths d JOIN vaccinations v ON d.location = v.location AND d.date = v.date
ORDER BY d.location, d.date
