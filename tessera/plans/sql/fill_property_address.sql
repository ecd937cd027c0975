-- NULL addresses filled with the smallest non-NULL address of the same parcel.
SELECT h.* REPLACE (coalesce(h.property_address, d.addr) AS property_address)
FROM housing h
LEFT JOIN (SELECT parcel_id, min(property_address) AS addr FROM housing
           WHERE parcel_id IS NOT NULL AND property_address IS NOT NULL GROUP BY parcel_id) d
  ON h.parcel_id = d.parcel_id
