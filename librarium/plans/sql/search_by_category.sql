-- Books where any folded category contains 'fiction'; the 1000 smallest ids.
SELECT * EXCLUDE (first_seq, last_seq)
FROM catalog
WHERE len(list_filter(categories, lambda c: contains(lower(strip_accents(c)), 'fiction'))) > 0
ORDER BY book_id
LIMIT 1000
