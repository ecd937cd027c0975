-- Result-page addresses per search, one per full page (keyword form-encoded by hand).
WITH c AS (
  SELECT search_id, keyword,
         CAST(floor(TRY_CAST(replace(nullif(regexp_extract(count_text, '([0-9]+(?:,[0-9]+)*)', 1), ''), ',', '')
                    AS DECIMAL(38,0)) / 15) AS INTEGER) AS n_pages
  FROM searches),
p AS (SELECT search_id, keyword, CAST(unnest(range(0, n_pages)) AS INTEGER) AS page_no FROM c WHERE n_pages > 0)
SELECT search_id, keyword, page_no, page_no * 10 AS start,
       'https://jobs.example.test/jobs?q=' || replace(url_encode(keyword), '%20', '+')
       || '&l=Toronto%2C+ON&radius=50&start=' || CAST(page_no * 10 AS VARCHAR) AS url
FROM p
