-- Largest single-location cumulative death count per continent (strict integer reading).
SELECT continent,
       max(CASE WHEN regexp_full_match(trim(total_deaths), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(total_deaths) AS INTEGER) END) AS total_death_count
FROM deaths WHERE continent IS NOT NULL GROUP BY continent
ORDER BY total_death_count DESC NULLS LAST, continent
