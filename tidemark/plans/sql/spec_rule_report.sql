-- Key, operation and sequence rules of the two change-feed load specs.
SELECT 'customer_cdc' AS spec_name, 'has_key' AS rule, count(*) FILTER (WHERE coalesce(customer_id IS NOT NULL, false))::BIGINT AS passed, count(*) FILTER (WHERE NOT coalesce(customer_id IS NOT NULL, false))::BIGINT AS failed FROM customer_cdc
UNION ALL
SELECT 'customer_cdc' AS spec_name, 'valid_operation' AS rule, count(*) FILTER (WHERE coalesce(Op IN ('I', 'U', 'D'), false))::BIGINT AS passed, count(*) FILTER (WHERE NOT coalesce(Op IN ('I', 'U', 'D'), false))::BIGINT AS failed FROM customer_cdc
UNION ALL
SELECT 'customer_cdc' AS spec_name, 'has_sequence' AS rule, count(*) FILTER (WHERE coalesce(updated_at IS NOT NULL, false))::BIGINT AS passed, count(*) FILTER (WHERE NOT coalesce(updated_at IS NOT NULL, false))::BIGINT AS failed FROM customer_cdc
UNION ALL
SELECT 'address_cdc' AS spec_name, 'has_key' AS rule, count(*) FILTER (WHERE coalesce(customer_id IS NOT NULL AND address_no IS NOT NULL, false))::BIGINT AS passed, count(*) FILTER (WHERE NOT coalesce(customer_id IS NOT NULL AND address_no IS NOT NULL, false))::BIGINT AS failed FROM address_cdc
UNION ALL
SELECT 'address_cdc' AS spec_name, 'valid_operation' AS rule, count(*) FILTER (WHERE coalesce(Op IN ('I', 'U', 'D'), false))::BIGINT AS passed, count(*) FILTER (WHERE NOT coalesce(Op IN ('I', 'U', 'D'), false))::BIGINT AS failed FROM address_cdc
UNION ALL
SELECT 'address_cdc' AS spec_name, 'has_sequence' AS rule, count(*) FILTER (WHERE coalesce(updated_at IS NOT NULL, false))::BIGINT AS passed, count(*) FILTER (WHERE NOT coalesce(updated_at IS NOT NULL, false))::BIGINT AS failed FROM address_cdc
