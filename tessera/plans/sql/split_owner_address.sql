-- Owner address parts 3, 2, 1 from the right; commas and full stops separate; >4 parts give NULLs.
WITH p AS (SELECT *, string_split(replace(owner_address, ',', '.'), '.') AS parts FROM housing)
SELECT * EXCLUDE (parts),
       CASE WHEN len(parts) BETWEEN 3 AND 4 THEN nullif(parts[len(parts) - 2], '') END AS owner_split_address,
       CASE WHEN len(parts) BETWEEN 2 AND 4 THEN nullif(parts[len(parts) - 1], '') END AS owner_split_city,
       CASE WHEN len(parts) BETWEEN 1 AND 4 THEN nullif(parts[len(parts)], '') END AS owner_split_state
FROM p
