-- The lowest unique_id of each duplicate-key group, NULL keys grouping together.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date, legal_reference
                               ORDER BY unique_id) AS rn
  FROM housing) WHERE rn = 1
