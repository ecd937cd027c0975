-- Sales without the replaced source columns.
SELECT * EXCLUDE (owner_address, tax_district, property_address, sale_date) FROM housing
