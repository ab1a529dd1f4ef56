-- Books per (author in any position, calendar year) for pairs with more than one publisher.
SELECT author, year, count(DISTINCT book_id) AS book_count,
       count(DISTINCT lower(strip_accents(publisher))) AS publishers_count
FROM (SELECT book_id, unnest(book_authors) AS author, substr(year, 1, 4) AS year, publisher FROM catalog
      WHERE publisher IS NOT NULL AND regexp_matches(year, '^[0-9]{4}'))
WHERE author IS NOT NULL AND lower(author) NOT IN ('null', 'unknown')
GROUP BY author, year
HAVING count(DISTINCT lower(strip_accents(publisher))) > 1
