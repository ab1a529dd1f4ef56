-- Books whose folded search key contains 'py'; the 1000 smallest ids.
SELECT * EXCLUDE (first_seq, last_seq)
FROM catalog
WHERE contains(lower(strip_accents(search_key)), lower(strip_accents('Py')))
ORDER BY book_id
LIMIT 1000
