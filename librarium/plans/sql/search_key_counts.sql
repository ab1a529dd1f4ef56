-- Books per folded search key, largest first.
SELECT min(search_key) AS search_key, count(*) AS book_count
FROM catalog
GROUP BY lower(strip_accents(search_key))
ORDER BY book_count DESC, search_key ASC
