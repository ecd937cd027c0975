-- Full result pages per search from the first number in its count text.
SELECT search_id, keyword, count_text,
       CAST(floor(TRY_CAST(replace(nullif(regexp_extract(count_text, '([0-9]+(?:,[0-9]+)*)', 1), ''), ',', '')
                  AS DECIMAL(38,0)) / 15) AS INTEGER) AS n_pages
FROM searches
