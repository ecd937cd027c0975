-- All sales by parcel, NULL parcels first.
SELECT * FROM housing ORDER BY parcel_id NULLS FIRST, unique_id
