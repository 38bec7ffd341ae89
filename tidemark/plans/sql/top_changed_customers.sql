-- Twenty customers with the most distinct change events.
WITH c AS (
  SELECT customer_id, count(DISTINCT change_seq) AS changes, min(updated_at) AS first_change, max(updated_at) AS last_change
  FROM customer_cdc WHERE customer_id IS NOT NULL GROUP BY 1
),
r AS (SELECT row_number() OVER (ORDER BY changes DESC, customer_id) AS rank, * FROM c)
SELECT rank::INT AS rank, customer_id, changes::BIGINT AS changes, first_change, last_change FROM r WHERE rank <= 20
