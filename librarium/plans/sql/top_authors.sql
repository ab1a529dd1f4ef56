-- Three known first authors with the most books.
SELECT book_authors[1] AS author, count(*) AS count
FROM catalog
WHERE book_authors[1] IS NOT NULL AND lower(book_authors[1]) NOT IN ('null', 'unknown')
GROUP BY 1
ORDER BY count DESC, author ASC
LIMIT 3
