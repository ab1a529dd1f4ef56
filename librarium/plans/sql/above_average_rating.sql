-- Distinct books rated above the mean of rated books (exact: rating * n > sum).
SELECT min(book_title) AS book_title, averageRating
FROM catalog
WHERE averageRating * (SELECT count(averageRating) FROM catalog) > (SELECT sum(averageRating) FROM catalog)
GROUP BY lower(strip_accents(book_title)), averageRating
