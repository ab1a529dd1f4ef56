-- Distinct books whose retail price is more than 20% below a positive list price, exactly.
SELECT min(book_title) AS book_title, amount_listPrice, amount_retailPrice
FROM catalog
WHERE amount_listPrice > 0 AND amount_retailPrice IS NOT NULL
  AND (amount_listPrice - amount_retailPrice) * 10 > amount_listPrice * 2
GROUP BY lower(strip_accents(book_title)), amount_listPrice, amount_retailPrice
