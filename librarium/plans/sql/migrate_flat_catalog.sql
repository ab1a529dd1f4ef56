-- Flat rows with the four collection texts parsed; malformed text becomes NULL and is flagged.
SELECT * REPLACE (
         CASE WHEN json_valid(book_authors) THEN TRY_CAST(CAST(book_authors AS JSON) AS VARCHAR[]) END AS book_authors,
         CASE WHEN json_valid(industryIdentifiers)
              THEN TRY_CAST(CAST(industryIdentifiers AS JSON) AS MAP(VARCHAR, VARCHAR)[]) END AS industryIdentifiers,
         CASE WHEN json_valid(categories) THEN TRY_CAST(CAST(categories AS JSON) AS VARCHAR[]) END AS categories,
         CASE WHEN json_valid(imageLinks) THEN TRY_CAST(CAST(imageLinks AS JSON) AS MAP(VARCHAR, VARCHAR)) END AS imageLinks),
       NOT (book_authors IS NOT NULL AND NOT json_valid(book_authors)) AS authors_valid,
       NOT (categories IS NOT NULL AND NOT json_valid(categories)) AS categories_valid
FROM catalog_flat
