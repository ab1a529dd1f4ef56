-- Per known folded publisher: books, ebooks, rated books, exact mean rating and mean retail price.
SELECT min(publisher) AS publisher, count(*) AS book_count,
       count(*) FILTER (WHERE isEbook) AS ebook_count,
       count(averageRating) AS rated_count,
       CAST(CAST(sign(sum(averageRating)) * ((abs(sum(CAST(averageRating * 100 AS HUGEINT))) * 20000 + count(averageRating)) // nullif(2 * count(averageRating), 0)) AS DECIMAL(38, 0))
            * CAST(0.000001 AS DECIMAL(7, 6)) AS DECIMAL(7, 6)) AS avg_rating,
       CAST(CAST(sign(sum(amount_retailPrice)) * ((abs(sum(CAST(amount_retailPrice * 100 AS HUGEINT))) * 20000 + count(amount_retailPrice)) // nullif(2 * count(amount_retailPrice), 0)) AS DECIMAL(38, 0))
            * CAST(0.000001 AS DECIMAL(7, 6)) AS DECIMAL(14, 6)) AS avg_retail_price
FROM catalog
WHERE publisher IS NOT NULL AND lower(publisher) NOT IN ('null', 'unknown')
GROUP BY lower(strip_accents(publisher))
