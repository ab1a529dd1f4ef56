-- Landed 200 responses whose body is not JSON, with the earliest landing and the body length.
SELECT run_id, start_index, min(fetched_at) AS fetched_at, CAST(max(length(body)) AS INTEGER) AS body_chars
FROM page_log
WHERE status = 200 AND NOT json_valid(body)
GROUP BY run_id, start_index
