-- Calendar year (undated as 'Unknown') with the highest exact mean retail price.
SELECT year, avg_price FROM (
  SELECT min(y) AS year,
         CAST(CAST(sign(sum(amount_retailPrice)) * ((abs(sum(CAST(amount_retailPrice * 100 AS HUGEINT))) * 20000 + count(*)) // (2 * count(*))) AS DECIMAL(38, 0))
              * CAST(0.000001 AS DECIMAL(7, 6)) AS DECIMAL(14, 6)) AS avg_price
  FROM (SELECT coalesce(CASE WHEN regexp_matches(year, '^[0-9]{4}') THEN substr(year, 1, 4) END, 'Unknown') AS y,
               amount_retailPrice
        FROM catalog WHERE amount_retailPrice IS NOT NULL)
  GROUP BY lower(strip_accents(y))
)
ORDER BY avg_price DESC, year ASC
LIMIT 1
