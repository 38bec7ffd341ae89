-- Pass and fail counts of the five change-feed rules.
SELECT 'has_customer_id' AS rule, count(*) FILTER (WHERE coalesce(customer_id IS NOT NULL, false))::BIGINT AS passed,
  count(*) FILTER (WHERE NOT coalesce(customer_id IS NOT NULL, false))::BIGINT AS failed FROM customer_cdc
UNION ALL
SELECT 'has_email' AS rule, count(*) FILTER (WHERE coalesce(email IS NOT NULL, false))::BIGINT AS passed,
  count(*) FILTER (WHERE NOT coalesce(email IS NOT NULL, false))::BIGINT AS failed FROM customer_cdc
UNION ALL
SELECT 'valid_email_format' AS rule, count(*) FILTER (WHERE coalesce(email LIKE '%@%', false))::BIGINT AS passed,
  count(*) FILTER (WHERE NOT coalesce(email LIKE '%@%', false))::BIGINT AS failed FROM customer_cdc
UNION ALL
SELECT 'valid_operation' AS rule, count(*) FILTER (WHERE coalesce(Op IN ('I', 'U', 'D'), false))::BIGINT AS passed,
  count(*) FILTER (WHERE NOT coalesce(Op IN ('I', 'U', 'D'), false))::BIGINT AS failed FROM customer_cdc
UNION ALL
SELECT 'has_sequence' AS rule, count(*) FILTER (WHERE coalesce(updated_at IS NOT NULL, false))::BIGINT AS passed,
  count(*) FILTER (WHERE NOT coalesce(updated_at IS NOT NULL, false))::BIGINT AS failed FROM customer_cdc
