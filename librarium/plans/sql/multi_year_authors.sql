-- Known first authors with at least three distinct date texts.
SELECT book_authors[1] AS author, count(DISTINCT year) AS years
FROM catalog
WHERE year IS NOT NULL AND book_authors[1] IS NOT NULL AND lower(book_authors[1]) NOT IN ('null', 'unknown')
GROUP BY 1
HAVING count(DISTINCT year) >= 3
ORDER BY author ASC
LIMIT 1000
