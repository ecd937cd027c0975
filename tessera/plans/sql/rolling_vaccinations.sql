-- Running dose total per location over joined pairs of real locations, tied dates sharing a total.
WITH p AS (
  SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations,
         CASE WHEN regexp_full_match(trim(v.new_vaccinations), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(v.new_vaccinations) AS INTEGER) END AS doses
  FROM deaths d JOIN vaccinations v ON d.location = v.location AND d.date = v.date
  WHERE d.continent IS NOT NULL),
t AS (
  SELECT *, CAST(sum(doses) OVER (PARTITION BY location ORDER BY date
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS people_vaccinated_by_date
  FROM p)
SELECT continent, location, date, population, new_vaccinations, people_vaccinated_by_date,
       people_vaccinated_by_date / NULLIF(population, 0) AS vac_per
FROM t
