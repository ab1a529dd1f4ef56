-- First author and date text groups with several books in the flat export, leaving out malformed author text.
SELECT CASE WHEN a IS NOT NULL AND lower(a) NOT IN ('null', 'unknown') THEN a ELSE 'UNKNOWN' END AS author,
       year, count(*) AS book_count
FROM (SELECT TRY_CAST(CAST(book_authors AS JSON) AS VARCHAR[])[1] AS a, year FROM catalog_flat
      WHERE (book_authors IS NULL OR json_valid(book_authors)) AND year IS NOT NULL)
GROUP BY 1, 2
HAVING count(*) > 1
ORDER BY book_count DESC, author ASC, year ASC
LIMIT 1000
