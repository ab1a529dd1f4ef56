-- Mean page count per first category (NULL pages as 0), rounded half up to 4 places.
SELECT coalesce(categories[1], 'Uncategorized') AS category,
       CAST(CAST(sign(sum(coalesce(pageCount, 0))) * ((abs(sum(CAST(coalesce(pageCount, 0) AS HUGEINT))) * 20000 + count(*)) // (2 * count(*))) AS DECIMAL(38, 0))
            * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(14, 4)) AS avg_page_count
FROM catalog
GROUP BY 1
