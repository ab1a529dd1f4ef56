-- Distinct books with more than three listed authors.
SELECT min(book_title) AS book_title, CAST(len(book_authors) AS INTEGER) AS author_count
FROM catalog
WHERE len(book_authors) > 3
GROUP BY lower(strip_accents(book_title)), len(book_authors)
