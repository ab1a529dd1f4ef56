-- Books matching title 'ou', an author 'a', publisher 'books' and search key 'i', all folded.
SELECT * EXCLUDE (first_seq, last_seq)
FROM catalog
WHERE contains(lower(strip_accents(book_title)), 'ou')
  AND len(list_filter(book_authors, lambda a: contains(lower(strip_accents(a)), 'a'))) > 0
  AND contains(lower(strip_accents(publisher)), 'books')
  AND contains(lower(strip_accents(search_key)), 'i')
ORDER BY book_id
LIMIT 1000
