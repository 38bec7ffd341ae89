-- Customer rows created after 2026-07-08 00:00 UTC.
SELECT 'customer_full_load' AS table_name, customer_id, NULL::VARCHAR AS change_seq, created_at, updated_at
FROM customer_full_load WHERE created_at > TIMESTAMPTZ '2026-07-08 00:00:00+00'
UNION ALL
SELECT 'customer_cdc', customer_id, change_seq, created_at, updated_at
FROM customer_cdc WHERE created_at > TIMESTAMPTZ '2026-07-08 00:00:00+00'
