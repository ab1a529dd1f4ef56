-- Each sighting mapped to seq plus the 25 book columns; missing collections become empty.
SELECT seq, id AS book_id, search_key,
       volumeInfo.title AS book_title, volumeInfo.subtitle AS book_subtitle,
       coalesce(volumeInfo.authors, []::VARCHAR[]) AS book_authors,
       volumeInfo.description AS book_description,
       coalesce(volumeInfo.industryIdentifiers, []::MAP(VARCHAR, VARCHAR)[]) AS industryIdentifiers,
       volumeInfo.readingModes.text AS text_readingModes, volumeInfo.readingModes.image AS image_readingModes,
       volumeInfo.pageCount AS pageCount,
       coalesce(volumeInfo.categories, []::VARCHAR[]) AS categories,
       volumeInfo.language AS language,
       coalesce(volumeInfo.imageLinks, MAP {}::MAP(VARCHAR, VARCHAR)) AS imageLinks,
       volumeInfo.ratingsCount AS ratingsCount, volumeInfo.averageRating AS averageRating,
       saleInfo.country AS country, saleInfo.saleability AS saleability, saleInfo.isEbook AS isEbook,
       saleInfo.listPrice.amount AS amount_listPrice, saleInfo.listPrice.currencyCode AS currencyCode_listPrice,
       saleInfo.retailPrice.amount AS amount_retailPrice, saleInfo.retailPrice.currencyCode AS currencyCode_retailPrice,
       saleInfo.buyLink AS buyLink, volumeInfo.publishedDate AS year, volumeInfo.publisher AS publisher
FROM volumes
