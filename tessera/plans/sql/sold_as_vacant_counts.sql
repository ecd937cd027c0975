-- Spellings of the vacancy flag with their non-NULL counts.
SELECT sold_as_vacant, count(sold_as_vacant) AS n FROM housing GROUP BY sold_as_vacant
ORDER BY n, sold_as_vacant NULLS FIRST
