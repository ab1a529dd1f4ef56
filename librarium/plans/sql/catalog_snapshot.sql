-- A snapshot read back holds exactly the catalog's rows.
SELECT * FROM catalog
