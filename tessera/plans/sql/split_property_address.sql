-- Property address split at the first comma, untrimmed.
SELECT *,
       CASE WHEN instr(property_address, ',') > 0
            THEN substr(property_address, 1, instr(property_address, ',') - 1) END AS property_split_address,
       CASE WHEN instr(property_address, ',') > 0
            THEN substr(property_address, instr(property_address, ',') + 1)
            ELSE property_address END AS property_split_city
FROM housing
