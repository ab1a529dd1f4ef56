-- Books and mean page count per first category and format.
SELECT coalesce(categories[1], 'Uncategorized') AS category,
       CAST(CASE WHEN isEbook THEN 1 ELSE 0 END AS INTEGER) AS book_type,
       count(*) AS book_count,
       CAST(CAST(sign(sum(coalesce(pageCount, 0))) * ((abs(sum(CAST(coalesce(pageCount, 0) AS HUGEINT))) * 20000 + count(*)) // (2 * count(*))) AS DECIMAL(38, 0))
            * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(14, 4)) AS avg_page_count
FROM catalog
GROUP BY 1, 2
