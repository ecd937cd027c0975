-- Per real location and Monday-started week: reports, summed new cases, the sum of the week just before, and growth.
WITH weekly AS (
  SELECT location, CAST(date_trunc('week', date) AS DATE) AS week_start,
         count(*) AS reports, sum(new_cases) AS new_cases
  FROM deaths WHERE continent IS NOT NULL AND date IS NOT NULL
  GROUP BY location, CAST(date_trunc('week', date) AS DATE))
SELECT w.location, w.week_start, w.reports, w.new_cases, p.new_cases AS previous_week_cases,
       (w.new_cases - p.new_cases) / NULLIF(p.new_cases, 0) AS growth
FROM weekly w
LEFT JOIN weekly p
  ON p.location IS NOT DISTINCT FROM w.location AND p.week_start = w.week_start - INTERVAL 7 DAY
ORDER BY w.location NULLS FIRST, w.week_start
