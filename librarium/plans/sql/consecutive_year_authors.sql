-- Known authors in any position with books in three consecutive calendar years.
WITH ay AS (
  SELECT DISTINCT author, CAST(substr(year, 1, 4) AS INTEGER) AS y
  FROM (SELECT unnest(book_authors) AS author, year FROM catalog)
  WHERE author IS NOT NULL AND lower(author) NOT IN ('null', 'unknown') AND regexp_matches(year, '^[0-9]{4}')
)
SELECT count(DISTINCT a.author) AS author_count
FROM ay a JOIN ay b ON a.author = b.author AND b.y = a.y + 1
          JOIN ay c ON a.author = c.author AND c.y = a.y + 2
