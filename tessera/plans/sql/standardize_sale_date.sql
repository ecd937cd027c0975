-- Sale timestamps set to midnight, plus the sale day as a date.
SELECT * REPLACE (CAST(CAST(sale_date AS DATE) AS TIMESTAMP) AS sale_date),
       CAST(sale_date AS DATE) AS sale_date_converted
FROM housing
