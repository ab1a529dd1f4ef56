-- Per search key as given: distinct sightings fetched, accepted and rejected.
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
)
SELECT search_key, count(*) AS fetched_count,
       count(*) FILTER (WHERE len(reasons) = 0) AS stored_count,
       count(*) FILTER (WHERE len(reasons) > 0) AS rejected_count
FROM checked
GROUP BY search_key
