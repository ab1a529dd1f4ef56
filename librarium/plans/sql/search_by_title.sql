-- Books whose folded title contains the folded term 'Thé'; the 1000 smallest ids.
SELECT * EXCLUDE (first_seq, last_seq)
FROM catalog
WHERE contains(lower(strip_accents(book_title)), lower(strip_accents('Thé')))
ORDER BY book_id
LIMIT 1000
