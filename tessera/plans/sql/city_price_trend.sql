-- Yearly median price per city of the cleaned sales, with the change from the year before.
WITH donor AS (
  SELECT parcel_id, min(property_address) AS addr FROM housing
  WHERE parcel_id IS NOT NULL AND property_address IS NOT NULL GROUP BY parcel_id),
sales AS (
  SELECT DISTINCT h.parcel_id, coalesce(h.property_address, d.addr) AS address, sale_price,
         CAST(sale_date AS DATE) AS day, legal_reference
  FROM housing h LEFT JOIN donor d ON h.parcel_id = d.parcel_id),
placed AS (
  SELECT upper(trim(substr(address, instr(address, ',') + 1))) AS city, CAST(year(day) AS INTEGER) AS sale_year, sale_price
  FROM sales WHERE instr(address, ',') > 0 AND day IS NOT NULL AND sale_price > 0 AND isfinite(sale_price)),
yearly AS (
  SELECT city, sale_year, count(*) AS n_sales, median(sale_price) AS median_price
  FROM placed WHERE city <> '' GROUP BY city, sale_year)
SELECT y.city, y.sale_year, y.n_sales, y.median_price, y.median_price / b.median_price - 1 AS price_change
FROM yearly y LEFT JOIN yearly b ON b.city = y.city AND b.sale_year = y.sale_year - 1
