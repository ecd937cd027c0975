-- The whole clean-up: dates, fill, splits, recode, de-duplicate, drop source columns.
WITH dated AS (
  SELECT * REPLACE (CAST(CAST(sale_date AS DATE) AS TIMESTAMP) AS sale_date),
         CAST(sale_date AS DATE) AS sale_date_converted
  FROM housing),
donor AS (
  SELECT parcel_id, min(property_address) AS addr FROM housing
  WHERE parcel_id IS NOT NULL AND property_address IS NOT NULL GROUP BY parcel_id),
filled AS (
  SELECT h.* REPLACE (coalesce(h.property_address, d.addr) AS property_address)
  FROM dated h LEFT JOIN donor d ON h.parcel_id = d.parcel_id),
split AS (
  SELECT *,
         CASE WHEN instr(property_address, ',') > 0
              THEN substr(property_address, 1, instr(property_address, ',') - 1) END AS property_split_address,
         CASE WHEN instr(property_address, ',') > 0
              THEN substr(property_address, instr(property_address, ',') + 1)
              ELSE property_address END AS property_split_city,
         string_split(replace(owner_address, ',', '.'), '.') AS parts
  FROM filled),
recoded AS (
  SELECT * EXCLUDE (parts) REPLACE (
           CASE WHEN upper(rtrim(sold_as_vacant)) = 'Y' THEN 'Yes'
                WHEN upper(rtrim(sold_as_vacant)) = 'N' THEN 'No'
                ELSE sold_as_vacant END AS sold_as_vacant),
         CASE WHEN len(parts) BETWEEN 3 AND 4 THEN nullif(parts[len(parts) - 2], '') END AS owner_split_address,
         CASE WHEN len(parts) BETWEEN 2 AND 4 THEN nullif(parts[len(parts) - 1], '') END AS owner_split_city,
         CASE WHEN len(parts) BETWEEN 1 AND 4 THEN nullif(parts[len(parts)], '') END AS owner_split_state
  FROM split),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date, legal_reference
                               ORDER BY unique_id) AS rn
  FROM recoded)
SELECT unique_id, parcel_id, land_use, sale_price, legal_reference, sold_as_vacant, owner_name, acreage,
       sale_date_converted, property_split_address, property_split_city,
       owner_split_address, owner_split_city, owner_split_state
FROM numbered WHERE rn = 1
