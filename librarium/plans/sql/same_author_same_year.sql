-- (first author, date text) groups with more than one book; missing or placeholder authors read 'UNKNOWN'.
SELECT CASE WHEN book_authors[1] IS NOT NULL AND lower(book_authors[1]) NOT IN ('null', 'unknown')
            THEN book_authors[1] ELSE 'UNKNOWN' END AS author,
       year, count(*) AS book_count
FROM catalog
WHERE year IS NOT NULL
GROUP BY 1, 2
HAVING count(*) > 1
ORDER BY book_count DESC, author ASC, year ASC
LIMIT 1000
