-- (first author, calendar year) groups with more than one book.
SELECT CASE WHEN book_authors[1] IS NOT NULL AND lower(book_authors[1]) NOT IN ('null', 'unknown')
            THEN book_authors[1] ELSE 'UNKNOWN' END AS author,
       substr(year, 1, 4) AS year, count(*) AS book_count
FROM catalog
WHERE regexp_matches(year, '^[0-9]{4}')
GROUP BY 1, 2
HAVING count(*) > 1
ORDER BY book_count DESC, author ASC, year ASC
LIMIT 1000
