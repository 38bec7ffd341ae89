-- Per company, exported customers and those never touched by the change feed.
WITH l AS (
  SELECT customer_id, max((updated_at IS NOT NULL, updated_at, company_id)) AS m
  FROM customer_full_load WHERE customer_id IS NOT NULL GROUP BY 1
),
t AS (SELECT DISTINCT customer_id FROM customer_cdc WHERE customer_id IS NOT NULL)
SELECT m[3] AS company_id, count(*)::BIGINT AS exported,
  count(*) FILTER (WHERE t.customer_id IS NULL)::BIGINT AS untouched
FROM l LEFT JOIN t USING (customer_id) GROUP BY 1
