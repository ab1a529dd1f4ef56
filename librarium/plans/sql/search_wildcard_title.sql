-- Books whose lower-cased title contains a match of 'br_n%th'; the 1000 smallest ids.
SELECT * EXCLUDE (first_seq, last_seq)
FROM catalog
WHERE lower(book_title) LIKE '%br_n%th%'
ORDER BY book_id
LIMIT 1000
