-- Distinct books whose ratings count is above the mean count, most rated first.
SELECT min(book_title) AS book_title, ratingsCount
FROM catalog
WHERE CAST(ratingsCount AS HUGEINT) * (SELECT count(ratingsCount) FROM catalog)
      > (SELECT sum(CAST(ratingsCount AS HUGEINT)) FROM catalog)
GROUP BY lower(strip_accents(book_title)), ratingsCount
ORDER BY ratingsCount DESC, book_title ASC NULLS LAST
