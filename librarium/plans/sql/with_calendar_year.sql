-- The catalog with the date text replaced by its leading four digits, or NULL.
SELECT * REPLACE (CASE WHEN regexp_matches(year, '^[0-9]{4}') THEN substr(year, 1, 4) END AS year)
FROM catalog
