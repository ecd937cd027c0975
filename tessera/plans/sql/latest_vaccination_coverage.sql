-- Running dose total and population share at each location's latest joined date.
WITH p AS (
  SELECT d.continent, d.location, d.date, d.population,
         CASE WHEN regexp_full_match(trim(v.new_vaccinations), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(v.new_vaccinations) AS INTEGER) END AS doses
  FROM deaths d JOIN vaccinations v ON d.location = v.location AND d.date = v.date
  WHERE d.continent IS NOT NULL),
t AS (
  SELECT *, CAST(sum(doses) OVER (PARTITION BY location ORDER BY date
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
  FROM p),
last AS (SELECT location, max(date) AS last_date FROM t GROUP BY location)
SELECT t.location, max(t.continent) AS continent, l.last_date, max(t.population) AS population,
       max(t.total) AS people_vaccinated_by_date,
       max(t.total) / NULLIF(max(t.population), 0) AS vac_per
FROM t JOIN last l ON t.location = l.location AND t.date = l.last_date
GROUP BY t.location, l.last_date
