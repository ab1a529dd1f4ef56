-- Known folded publisher with the most books.
SELECT min(publisher) AS publisher, count(*) AS book_count
FROM catalog
WHERE publisher IS NOT NULL AND lower(publisher) NOT IN ('null', 'unknown')
GROUP BY lower(strip_accents(publisher))
ORDER BY book_count DESC, publisher ASC
LIMIT 1
