-- Accepted sightings folded per book: latest search key and title, first version of the rest.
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
  SELECT seq, book_id, search_key, volumeInfo AS vi, saleInfo AS si FROM checked WHERE len(reasons) = 0
)
SELECT book_id,
       arg_max_null(search_key, seq) AS search_key,
       arg_max_null(vi.title, seq) AS book_title,
       arg_min_null(vi.subtitle, seq) AS book_subtitle,
       arg_min_null(coalesce(vi.authors, []::VARCHAR[]), seq) AS book_authors,
       arg_min_null(vi.description, seq) AS book_description,
       arg_min_null(coalesce(vi.industryIdentifiers, []::MAP(VARCHAR, VARCHAR)[]), seq) AS industryIdentifiers,
       arg_min_null(vi.readingModes.text, seq) AS text_readingModes,
       arg_min_null(vi.readingModes.image, seq) AS image_readingModes,
       arg_min_null(TRY_CAST(vi.pageCount AS INTEGER), seq) AS pageCount,
       arg_min_null(coalesce(vi.categories, []::VARCHAR[]), seq) AS categories,
       arg_min_null(vi.language, seq) AS language,
       arg_min_null(coalesce(vi.imageLinks, MAP {}::MAP(VARCHAR, VARCHAR)), seq) AS imageLinks,
       arg_min_null(TRY_CAST(vi.ratingsCount AS INTEGER), seq) AS ratingsCount,
       arg_min_null(TRY_CAST(round(vi.averageRating, 2) AS DECIMAL(3, 2)), seq) AS averageRating,
       arg_min_null(si.country, seq) AS country,
       arg_min_null(si.saleability, seq) AS saleability,
       arg_min_null(si.isEbook, seq) AS isEbook,
       arg_min_null(TRY_CAST(round(si.listPrice.amount, 2) AS DECIMAL(10, 2)), seq) AS amount_listPrice,
       arg_min_null(si.listPrice.currencyCode, seq) AS currencyCode_listPrice,
       arg_min_null(TRY_CAST(round(si.retailPrice.amount, 2) AS DECIMAL(10, 2)), seq) AS amount_retailPrice,
       arg_min_null(si.retailPrice.currencyCode, seq) AS currencyCode_retailPrice,
       arg_min_null(si.buyLink, seq) AS buyLink,
       arg_min_null(vi.publishedDate, seq) AS year,
       arg_min_null(vi.publisher, seq) AS publisher,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM typed
GROUP BY book_id
