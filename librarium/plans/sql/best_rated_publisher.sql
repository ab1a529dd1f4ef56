-- Best mean rating (unrated as 0, half up to 6 places) among folded publishers with more than 10 books.
SELECT publisher, avg_rating, book_count FROM (
  SELECT min(p) AS publisher,
         CAST(CAST(sign(sum(r)) * ((abs(sum(CAST(r * 100 AS HUGEINT))) * 20000 + count(*)) // (2 * count(*))) AS DECIMAL(38, 0))
              * CAST(0.000001 AS DECIMAL(7, 6)) AS DECIMAL(7, 6)) AS avg_rating,
         count(*) AS book_count
  FROM (SELECT coalesce(publisher, 'Unknown') AS p, coalesce(averageRating, 0) AS r FROM catalog)
  GROUP BY lower(strip_accents(p))
)
WHERE book_count > 10 AND avg_rating > 0
ORDER BY avg_rating DESC, publisher ASC
LIMIT 1
