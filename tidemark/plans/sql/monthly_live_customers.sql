-- Live customers per company at each month end of January to June 2026.
WITH months AS (SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS month),
ev AS (
  SELECT customer_id, company_id, updated_at, coalesce(Op = 'D', false) AS is_del, 1 AS src, change_seq
  FROM customer_cdc WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
  UNION ALL
  SELECT DISTINCT customer_id, company_id, updated_at, false, 0, NULL FROM customer_full_load WHERE customer_id IS NOT NULL
),
x AS (
  SELECT m.month, ev.* FROM months m JOIN ev
    ON ev.updated_at IS NULL OR ev.updated_at < timezone('UTC', (m.month + INTERVAL 1 MONTH)::TIMESTAMP)
),
dl AS (SELECT month, customer_id, max(updated_at) AS del_at FROM x WHERE is_del GROUP BY 1, 2),
up AS (
  SELECT x.*, (updated_at IS NOT NULL, updated_at, src, change_seq) AS o
  FROM x LEFT JOIN dl USING (month, customer_id)
  WHERE NOT is_del AND (del_at IS NULL OR updated_at > del_at)
),
cur AS (
  SELECT month, customer_id, arg_max(company_id, (o, company_id)) FILTER (WHERE company_id IS NOT NULL) AS company_id
  FROM up GROUP BY 1, 2
)
SELECT month, company_id, count(*)::BIGINT AS live_customers FROM cur GROUP BY 1, 2
