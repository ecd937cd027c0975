-- Spellings of the vacancy flag after recoding, with their non-NULL counts.
WITH r AS (SELECT CASE WHEN upper(rtrim(sold_as_vacant)) = 'Y' THEN 'Yes'
                       WHEN upper(rtrim(sold_as_vacant)) = 'N' THEN 'No'
                       ELSE sold_as_vacant END AS sold_as_vacant FROM housing)
SELECT sold_as_vacant, count(sold_as_vacant) AS n FROM r GROUP BY sold_as_vacant
ORDER BY n, sold_as_vacant NULLS FIRST
