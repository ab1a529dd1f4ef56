-- The hundred most sighted ids, with the number of distinct search keys that found them.
SELECT id AS book_id, count(*) AS sightings, count(DISTINCT search_key) AS search_keys
FROM (SELECT DISTINCT ON (seq) * FROM volumes)
WHERE id IS NOT NULL
GROUP BY id
ORDER BY sightings DESC, book_id ASC
LIMIT 100
