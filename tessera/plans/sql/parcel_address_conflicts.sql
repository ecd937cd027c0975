-- Parcels with two or more addresses that differ in more than case and white space.
SELECT parcel_id, count(DISTINCT lower(trim(regexp_replace(property_address, '\s+', ' ', 'g')))) AS n_addresses,
       count(*) - count(property_address) AS n_missing, min(property_address) AS fill_address
FROM housing WHERE parcel_id IS NOT NULL
GROUP BY parcel_id
HAVING count(DISTINCT lower(trim(regexp_replace(property_address, '\s+', ' ', 'g')))) > 1
