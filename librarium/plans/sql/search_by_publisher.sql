-- Books whose folded publisher contains 'press'; the 1000 smallest ids.
SELECT * EXCLUDE (first_seq, last_seq)
FROM catalog
WHERE contains(lower(strip_accents(publisher)), lower(strip_accents('PRESS')))
ORDER BY book_id
LIMIT 1000
