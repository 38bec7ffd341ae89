-- Customers whose latest event is a delete.
WITH ev AS (SELECT *, coalesce(Op = 'D', false) AS is_del FROM customer_cdc WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL),
s AS (
  SELECT customer_id,
    max((updated_at, change_seq)) FILTER (WHERE is_del) AS ld,
    max((updated_at, change_seq)) FILTER (WHERE NOT is_del) AS lu,
    count(DISTINCT change_seq) FILTER (WHERE is_del) AS deletes
  FROM ev GROUP BY 1
)
SELECT customer_id, ld[1] AS deleted_at, lu IS NOT NULL AS ever_inserted, deletes::BIGINT AS deletes
FROM s WHERE ld IS NOT NULL AND (lu IS NULL OR lu[1] <= ld[1])
