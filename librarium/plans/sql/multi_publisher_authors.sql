-- (author among a book's first five, date text) pairs with more than one folded publisher.
SELECT author, year, count(DISTINCT lower(strip_accents(publisher))) AS publishers_count
FROM (SELECT unnest(book_authors[1:5]) AS author, year, publisher FROM catalog
      WHERE publisher IS NOT NULL AND year IS NOT NULL)
WHERE author IS NOT NULL AND lower(author) NOT IN ('null', 'unknown')
GROUP BY author, year
HAVING count(DISTINCT lower(strip_accents(publisher))) > 1
ORDER BY publishers_count DESC, author ASC, year ASC
