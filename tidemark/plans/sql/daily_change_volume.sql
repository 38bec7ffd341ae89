-- Events and distinct customers per UTC commit day and operation code.
SELECT CAST(timezone('UTC', commit_ts) AS DATE) AS commit_date, Op, count(*)::BIGINT AS events,
  count(DISTINCT customer_id)::BIGINT AS customers
FROM customer_cdc GROUP BY 1, 2
