-- Per known author in any position: books, first-author books, distinct date texts, distinct folded publishers.
SELECT author, count(DISTINCT book_id) AS book_count,
       count(DISTINCT CASE WHEN author = first THEN book_id END) AS first_author_count,
       count(DISTINCT year) AS year_count,
       count(DISTINCT lower(strip_accents(publisher))) AS publisher_count
FROM (SELECT book_id, year, publisher, book_authors[1] AS first, unnest(book_authors) AS author FROM catalog)
WHERE author IS NOT NULL AND lower(author) NOT IN ('null', 'unknown')
GROUP BY author
