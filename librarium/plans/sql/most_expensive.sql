-- Top five distinct (title, retail price) pairs; titles folded for case and accents.
SELECT min(book_title) AS book_title, amount_retailPrice
FROM catalog
WHERE amount_retailPrice IS NOT NULL
GROUP BY lower(strip_accents(book_title)), amount_retailPrice
ORDER BY amount_retailPrice DESC, book_title ASC NULLS LAST
LIMIT 5
