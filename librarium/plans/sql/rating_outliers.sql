-- Distinct books more than two population standard deviations from the mean rating.
SELECT min(book_title) AS book_title, averageRating, CAST(coalesce(ratingsCount, 0) AS INTEGER) AS ratingsCount
FROM catalog, (SELECT avg(averageRating) AS m, stddev_pop(averageRating) AS s FROM catalog) stats
WHERE averageRating IS NOT NULL
  AND (averageRating > m + 2 * s OR averageRating < m - 2 * s)
GROUP BY lower(strip_accents(book_title)), averageRating, coalesce(ratingsCount, 0)
