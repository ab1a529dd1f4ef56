-- Per fetch run: pages landed and kept, items kept, and why paging stopped.
WITH p AS (
  SELECT run_id, start_index, any_value(search_key) AS search_key, any_value(max_results) AS max_results,
         any_value(status) AS status, any_value(body) AS body
  FROM page_log GROUP BY run_id, start_index
),
q AS (
  SELECT *, status = 200 AND NOT json_valid(body) AS corrupt,
         CASE WHEN status = 200 AND json_valid(body) THEN coalesce(json_array_length(body, '$.items'), 0) ELSE 0 END AS n
  FROM p
),
landed AS (
  SELECT run_id, any_value(search_key) AS search_key, any_value(max_results) AS max_results, count(*) AS pages_landed
  FROM q GROUP BY run_id
),
w AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY start_index) - 1 AS pos,
         max(CASE WHEN status = 200 AND NOT corrupt AND n >= 40 THEN 0 ELSE 1 END)
           OVER (PARTITION BY run_id ORDER BY start_index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS blocked
  FROM q WHERE start_index % 40 = 0 AND start_index < max_results
),
r AS (SELECT *, pos = start_index // 40 AND coalesce(blocked, 0) = 0 AS reached FROM w),
agg AS (
  SELECT run_id, bool_or(reached AND corrupt) AS abandoned,
         count(*) FILTER (WHERE reached AND status = 200 AND NOT corrupt AND n > 0) AS pages,
         sum(CASE WHEN reached AND status = 200 AND NOT corrupt AND n > 0 THEN least(n, max_results - start_index) ELSE 0 END) AS items,
         max(CASE WHEN reached AND NOT (status = 200 AND NOT corrupt AND n >= 40)
                  THEN CASE WHEN status <> 200 THEN 'error_status' WHEN n = 0 THEN 'empty_page' ELSE 'short_page' END END) AS stop
  FROM r GROUP BY run_id
)
SELECT l.run_id, l.search_key, l.max_results, CAST(l.pages_landed AS INTEGER) AS pages_landed,
       CAST(CASE WHEN a.abandoned THEN 0 ELSE coalesce(a.pages, 0) END AS INTEGER) AS pages_kept,
       CAST(CASE WHEN a.abandoned THEN 0 ELSE coalesce(a.items, 0) END AS INTEGER) AS items_kept,
       CASE WHEN a.abandoned THEN 'corrupt_page'
            WHEN coalesce(a.items, 0) = l.max_results THEN 'max_results'
            WHEN a.stop IS NULL THEN 'missing_page'
            ELSE a.stop END AS stop_reason
FROM landed l LEFT JOIN agg a USING (run_id)
