-- Distinct books with calendar year after 2010 and at least 500 pages.
SELECT min(book_title) AS book_title, CAST(coalesce(pageCount, 0) AS INTEGER) AS pageCount
FROM catalog
WHERE regexp_matches(year, '^[0-9]{4}') AND substr(year, 1, 4) > '2010' AND coalesce(pageCount, 0) >= 500
GROUP BY lower(strip_accents(book_title)), coalesce(pageCount, 0)
