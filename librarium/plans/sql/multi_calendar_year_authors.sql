-- Known first authors with books in at least three distinct calendar years.
SELECT book_authors[1] AS author, count(DISTINCT substr(year, 1, 4)) AS years
FROM catalog
WHERE regexp_matches(year, '^[0-9]{4}') AND book_authors[1] IS NOT NULL
  AND lower(book_authors[1]) NOT IN ('null', 'unknown')
GROUP BY 1
HAVING count(DISTINCT substr(year, 1, 4)) >= 3
ORDER BY author ASC
LIMIT 1000
