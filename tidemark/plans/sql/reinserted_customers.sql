-- Customers upserted again after a delete.
WITH ev AS (SELECT *, coalesce(Op = 'D', false) AS is_del FROM customer_cdc WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL),
s AS (
  SELECT customer_id,
    min(updated_at) FILTER (WHERE is_del) AS fd,
    max(updated_at) FILTER (WHERE is_del) AS ld,
    max(updated_at) FILTER (WHERE NOT is_del) AS lu,
    count(DISTINCT change_seq) FILTER (WHERE is_del) AS deletes
  FROM ev GROUP BY 1
)
SELECT s.customer_id, s.deletes::BIGINT AS deletes,
  (SELECT min(e.updated_at) FROM ev e WHERE e.customer_id = s.customer_id AND NOT e.is_del AND e.updated_at > s.fd) AS first_reinsert_at,
  s.lu > s.ld AS is_live
FROM s WHERE s.fd IS NOT NULL AND s.lu > s.fd
