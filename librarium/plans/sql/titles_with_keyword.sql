-- Distinct folded titles containing two spaces.
SELECT min(book_title) AS book_title
FROM catalog
WHERE contains(lower(strip_accents(book_title)), '  ')
GROUP BY lower(strip_accents(book_title))
