-- Rows that de-duplication removes, with their number among their copies.
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date, legal_reference
                                    ORDER BY unique_id) AS INTEGER) AS row_num
  FROM housing) WHERE row_num > 1
ORDER BY property_address NULLS FIRST, unique_id
