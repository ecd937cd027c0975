-- Each sale lacking an address paired with every other sale of the same parcel.
SELECT a.unique_id, a.parcel_id, a.property_address, b.unique_id AS donor_unique_id,
       b.property_address AS donor_address, coalesce(a.property_address, b.property_address) AS filled_address
FROM housing a JOIN housing b ON a.parcel_id = b.parcel_id AND a.unique_id <> b.unique_id
WHERE a.property_address IS NULL
