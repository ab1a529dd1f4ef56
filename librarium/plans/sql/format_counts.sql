-- Books per format: 1 is ebook, 0 is physical or unknown.
SELECT CAST(CASE WHEN isEbook THEN 1 ELSE 0 END AS INTEGER) AS book_type, count(*) AS count
FROM catalog
GROUP BY 1
