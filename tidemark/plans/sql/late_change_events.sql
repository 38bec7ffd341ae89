-- Events that arrived after a newer change of the same customer had arrived.
WITH r AS (SELECT * FROM customer_cdc WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL),
pos AS (SELECT customer_id, commit_ts, change_seq, max(updated_at) AS m FROM r GROUP BY 1, 2, 3),
pm AS (
  SELECT customer_id, commit_ts, change_seq,
    max(m) OVER (PARTITION BY customer_id ORDER BY commit_ts, change_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer
  FROM pos
)
SELECT r.customer_id, r.change_seq, r.Op, r.updated_at, r.commit_ts, pm.newer AS newer_updated_at,
  (epoch_us(r.commit_ts) - epoch_us(r.updated_at)) / 1e6 AS lag_seconds
FROM r JOIN pm USING (customer_id, commit_ts, change_seq)
WHERE pm.newer > r.updated_at
