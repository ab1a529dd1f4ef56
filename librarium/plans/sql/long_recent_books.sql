-- Distinct books with date text after '2010' and at least 500 pages (NULL pages as 0).
SELECT min(book_title) AS book_title, CAST(coalesce(pageCount, 0) AS INTEGER) AS pageCount
FROM catalog
WHERE year IS NOT NULL AND year > '2010' AND coalesce(pageCount, 0) >= 500
GROUP BY lower(strip_accents(book_title)), coalesce(pageCount, 0)
