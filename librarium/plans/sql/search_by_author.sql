-- Books where any folded author contains the folded term 'klå'; the 1000 smallest ids.
SELECT * EXCLUDE (first_seq, last_seq)
FROM catalog
WHERE len(list_filter(book_authors, lambda a: contains(lower(strip_accents(a)), lower(strip_accents('klå'))))) > 0
ORDER BY book_id
LIMIT 1000
