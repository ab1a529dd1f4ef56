-- Exact mean retail price of ebooks and of other books, one row.
SELECT
  CAST(CAST(sign(sum(e)) * ((abs(sum(CAST(e * 100 AS HUGEINT))) * 20000 + count(e)) // nullif(2 * count(e), 0)) AS DECIMAL(38, 0))
       * CAST(0.000001 AS DECIMAL(7, 6)) AS DECIMAL(14, 6)) AS avg_ebook_price,
  CAST(CAST(sign(sum(p)) * ((abs(sum(CAST(p * 100 AS HUGEINT))) * 20000 + count(p)) // nullif(2 * count(p), 0)) AS DECIMAL(38, 0))
       * CAST(0.000001 AS DECIMAL(7, 6)) AS DECIMAL(14, 6)) AS avg_physical_price
FROM (SELECT CASE WHEN isEbook THEN amount_retailPrice END AS e,
             CASE WHEN isEbook IS NOT TRUE THEN amount_retailPrice END AS p
      FROM catalog WHERE amount_retailPrice IS NOT NULL)
