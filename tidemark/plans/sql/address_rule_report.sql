-- Pass and fail counts of the address change-feed rules per change file.
SELECT file_name, 'has_customer_id' AS rule, count(*) FILTER (WHERE coalesce(customer_id IS NOT NULL, false))::BIGINT AS passed,
  count(*) FILTER (WHERE NOT coalesce(customer_id IS NOT NULL, false))::BIGINT AS failed
FROM address_cdc GROUP BY file_name
UNION ALL
SELECT file_name, 'has_address_no' AS rule, count(*) FILTER (WHERE coalesce(address_no IS NOT NULL, false))::BIGINT AS passed,
  count(*) FILTER (WHERE NOT coalesce(address_no IS NOT NULL, false))::BIGINT AS failed
FROM address_cdc GROUP BY file_name
UNION ALL
SELECT file_name, 'valid_operation' AS rule, count(*) FILTER (WHERE coalesce(Op IN ('I', 'U', 'D'), false))::BIGINT AS passed,
  count(*) FILTER (WHERE NOT coalesce(Op IN ('I', 'U', 'D'), false))::BIGINT AS failed
FROM address_cdc GROUP BY file_name
UNION ALL
SELECT file_name, 'has_sequence' AS rule, count(*) FILTER (WHERE coalesce(updated_at IS NOT NULL, false))::BIGINT AS passed,
  count(*) FILTER (WHERE NOT coalesce(updated_at IS NOT NULL, false))::BIGINT AS failed
FROM address_cdc GROUP BY file_name
