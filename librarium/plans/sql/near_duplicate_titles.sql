-- Every pair of books whose folded title word sets have Jaccard at least 0.8 (brute force).
WITH w AS (
  SELECT book_id, list_distinct(list_filter(string_split_regex(lower(strip_accents(book_title)), '\s+'),
                                            lambda x: x <> '')) AS words
  FROM catalog WHERE book_title IS NOT NULL
),
s AS (SELECT * FROM w WHERE len(words) > 0),
p AS (
  SELECT a.book_id AS book_id_a, b.book_id AS book_id_b,
         len(list_intersect(a.words, b.words)) AS inter,
         len(a.words) + len(b.words) - len(list_intersect(a.words, b.words)) AS uni
  FROM s a JOIN s b ON a.book_id < b.book_id
)
SELECT book_id_a, book_id_b, CAST(inter AS DOUBLE) / uni AS jaccard
FROM p WHERE inter * 5 >= uni * 4
