-- Change events per operation code, NULL as its own group.
SELECT Op AS operation_type, count(*)::BIGINT AS event_count FROM customer_cdc GROUP BY Op
