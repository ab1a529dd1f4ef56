-- ISBN-13 numbers claimed by more than one book, with the sorted distinct book ids.
SELECT isbn, list_sort(list(DISTINCT book_id)) AS book_ids, count(DISTINCT book_id) AS book_count
FROM (SELECT book_id, ident['identifier'] AS isbn, ident['type'] AS kind
      FROM (SELECT book_id, unnest(industryIdentifiers) AS ident FROM catalog))
WHERE kind = 'ISBN_13' AND isbn IS NOT NULL
GROUP BY isbn
HAVING count(DISTINCT book_id) > 1
