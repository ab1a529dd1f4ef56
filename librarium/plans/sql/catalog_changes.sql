-- Books that the ingest adds (new) or whose search key, title or last arrival changes (updated).
WITH s AS (SELECT DISTINCT ON (seq) * FROM volumes),
checked AS (
  SELECT seq, id AS book_id, search_key, volumeInfo, saleInfo,
         list_sort(list_distinct(list_filter([
           CASE WHEN id IS NULL THEN 'null_id' END,
           CASE WHEN length(id) > 255 THEN 'long_id' END,
           CASE WHEN length(search_key) > 255 THEN 'long_key' END,
           CASE WHEN length(volumeInfo.title) > 255 THEN 'long_title' END,
           CASE WHEN length(volumeInfo.language) > 10 OR length(saleInfo.country) > 10
                  OR length(saleInfo.listPrice.currencyCode) > 10 OR length(saleInfo.retailPrice.currencyCode) > 10
                  OR length(saleInfo.saleability) > 50 THEN 'long_code' END,
           CASE WHEN strlen(volumeInfo.subtitle) > 65535 OR strlen(volumeInfo.description) > 65535
                  OR strlen(saleInfo.buyLink) > 65535 OR strlen(volumeInfo.publishedDate) > 65535
                  OR strlen(volumeInfo.publisher) > 65535 THEN 'long_text' END,
           CASE WHEN volumeInfo.pageCount NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_pages' END,
           CASE WHEN volumeInfo.ratingsCount NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_ratings_count' END,
           CASE WHEN abs(round(volumeInfo.averageRating, 2)) >= 10 THEN 'bad_rating' END,
           CASE WHEN abs(round(saleInfo.listPrice.amount, 2)) >= 100000000
                  OR abs(round(saleInfo.retailPrice.amount, 2)) >= 100000000 THEN 'bad_price' END
         ], lambda x: x IS NOT NULL))) AS reasons
  FROM s
),
typed AS (
  SELECT book_id, search_key, volumeInfo.title AS book_title, volumeInfo.subtitle AS book_subtitle,
         coalesce(volumeInfo.authors, []::VARCHAR[]) AS book_authors, volumeInfo.description AS book_description,
         coalesce(volumeInfo.industryIdentifiers, []::MAP(VARCHAR, VARCHAR)[]) AS industryIdentifiers,
         volumeInfo.readingModes.text AS text_readingModes, volumeInfo.readingModes.image AS image_readingModes,
         TRY_CAST(volumeInfo.pageCount AS INTEGER) AS pageCount,
         coalesce(volumeInfo.categories, []::VARCHAR[]) AS categories, volumeInfo.language AS language,
         coalesce(volumeInfo.imageLinks, MAP {}::MAP(VARCHAR, VARCHAR)) AS imageLinks,
         TRY_CAST(volumeInfo.ratingsCount AS INTEGER) AS ratingsCount,
         TRY_CAST(round(volumeInfo.averageRating, 2) AS DECIMAL(3, 2)) AS averageRating,
         saleInfo.country AS country, saleInfo.saleability AS saleability, saleInfo.isEbook AS isEbook,
         TRY_CAST(round(saleInfo.listPrice.amount, 2) AS DECIMAL(10, 2)) AS amount_listPrice,
         saleInfo.listPrice.currencyCode AS currencyCode_listPrice,
         TRY_CAST(round(saleInfo.retailPrice.amount, 2) AS DECIMAL(10, 2)) AS amount_retailPrice,
         saleInfo.retailPrice.currencyCode AS currencyCode_retailPrice,
         saleInfo.buyLink AS buyLink, volumeInfo.publishedDate AS year, volumeInfo.publisher AS publisher,
         seq AS first_seq, seq AS last_seq
  FROM checked WHERE len(reasons) = 0
),
versions AS (SELECT * FROM catalog UNION ALL BY NAME SELECT * FROM typed),
merged AS (
  SELECT book_id,
         arg_max_null(search_key, last_seq) AS search_key,
         arg_max_null(book_title, last_seq) AS book_title,
         arg_min_null(book_subtitle, first_seq) AS book_subtitle,
         arg_min_null(book_authors, first_seq) AS book_authors,
         arg_min_null(book_description, first_seq) AS book_description,
         arg_min_null(industryIdentifiers, first_seq) AS industryIdentifiers,
         arg_min_null(text_readingModes, first_seq) AS text_readingModes,
         arg_min_null(image_readingModes, first_seq) AS image_readingModes,
         arg_min_null(pageCount, first_seq) AS pageCount,
         arg_min_null(categories, first_seq) AS categories,
         arg_min_null(language, first_seq) AS language,
         arg_min_null(imageLinks, first_seq) AS imageLinks,
         arg_min_null(ratingsCount, first_seq) AS ratingsCount,
         arg_min_null(averageRating, first_seq) AS averageRating,
         arg_min_null(country, first_seq) AS country,
         arg_min_null(saleability, first_seq) AS saleability,
         arg_min_null(isEbook, first_seq) AS isEbook,
         arg_min_null(amount_listPrice, first_seq) AS amount_listPrice,
         arg_min_null(currencyCode_listPrice, first_seq) AS currencyCode_listPrice,
         arg_min_null(amount_retailPrice, first_seq) AS amount_retailPrice,
         arg_min_null(currencyCode_retailPrice, first_seq) AS currencyCode_retailPrice,
         arg_min_null(buyLink, first_seq) AS buyLink,
         arg_min_null(year, first_seq) AS year,
         arg_min_null(publisher, first_seq) AS publisher,
         min(first_seq) AS first_seq, max(last_seq) AS last_seq
  FROM versions
  GROUP BY book_id
)
SELECT m.book_id, CASE WHEN c.book_id IS NULL THEN 'new' ELSE 'updated' END AS change_kind,
       c.book_title AS old_title, m.book_title AS new_title,
       c.search_key AS old_search_key, m.search_key AS new_search_key
FROM merged m LEFT JOIN catalog c ON m.book_id = c.book_id
WHERE c.book_id IS NULL
   OR c.search_key IS DISTINCT FROM m.search_key
   OR c.book_title IS DISTINCT FROM m.book_title
   OR c.last_seq IS DISTINCT FROM m.last_seq
