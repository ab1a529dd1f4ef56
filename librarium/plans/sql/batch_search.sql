-- Every search request against every book (brute force): folded substring terms, or
-- case-insensitive patterns with wildcards; the max_rows smallest book ids per request.
WITH m AS (
  SELECT r.request_id, c.book_id, c.book_title, r.max_rows
  FROM search_requests r, catalog c
  WHERE (coalesce(r.title_term, '') = '' OR coalesce(CASE WHEN r.wildcards
           THEN lower(c.book_title) LIKE '%' || lower(r.title_term) || '%'
           ELSE contains(lower(strip_accents(c.book_title)), lower(strip_accents(r.title_term))) END, false))
    AND (coalesce(r.author_term, '') = '' OR coalesce(len(list_filter(c.book_authors, lambda a: CASE WHEN r.wildcards
           THEN lower(a) LIKE '%' || lower(r.author_term) || '%'
           ELSE contains(lower(strip_accents(a)), lower(strip_accents(r.author_term))) END)) > 0, false))
    AND (coalesce(r.publisher_term, '') = '' OR coalesce(CASE WHEN r.wildcards
           THEN lower(c.publisher) LIKE '%' || lower(r.publisher_term) || '%'
           ELSE contains(lower(strip_accents(c.publisher)), lower(strip_accents(r.publisher_term))) END, false))
    AND (coalesce(r.key_term, '') = '' OR coalesce(CASE WHEN r.wildcards
           THEN lower(c.search_key) LIKE '%' || lower(r.key_term) || '%'
           ELSE contains(lower(strip_accents(c.search_key)), lower(strip_accents(r.key_term))) END, false))
    AND (coalesce(r.category_term, '') = '' OR coalesce(len(list_filter(c.categories, lambda a: CASE WHEN r.wildcards
           THEN lower(a) LIKE '%' || lower(r.category_term) || '%'
           ELSE contains(lower(strip_accents(a)), lower(strip_accents(r.category_term))) END)) > 0, false))
)
SELECT request_id, book_id, book_title FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY book_id) AS rn FROM m
) WHERE rn <= max_rows
