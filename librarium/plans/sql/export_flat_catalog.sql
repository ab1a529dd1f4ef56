-- The catalog's 25 book columns with the four collections serialised as compact JSON text.
SELECT * EXCLUDE (first_seq, last_seq) REPLACE (
         CAST(to_json(book_authors) AS VARCHAR) AS book_authors,
         CAST(to_json(industryIdentifiers) AS VARCHAR) AS industryIdentifiers,
         CAST(to_json(categories) AS VARCHAR) AS categories,
         CAST(to_json(imageLinks) AS VARCHAR) AS imageLinks)
FROM catalog
