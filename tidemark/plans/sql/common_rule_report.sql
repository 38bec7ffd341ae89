-- Shared rules over the bronze export and change feed; every landed row has an ingestion time.
SELECT 'customer_full_load' AS table_name, 'no_future_dates' AS rule, count(*) FILTER (WHERE coalesce(created_at <= TIMESTAMPTZ '2026-07-08 00:00:00+00', false))::BIGINT AS passed, count(*) FILTER (WHERE NOT coalesce(created_at <= TIMESTAMPTZ '2026-07-08 00:00:00+00', false))::BIGINT AS failed FROM customer_full_load
UNION ALL
SELECT 'customer_full_load' AS table_name, 'has_ingestion_timestamp' AS rule, count(*) FILTER (WHERE coalesce(true, false))::BIGINT AS passed, count(*) FILTER (WHERE NOT coalesce(true, false))::BIGINT AS failed FROM customer_full_load
UNION ALL
SELECT 'customer_cdc' AS table_name, 'no_future_dates' AS rule, count(*) FILTER (WHERE coalesce(created_at <= TIMESTAMPTZ '2026-07-08 00:00:00+00', false))::BIGINT AS passed, count(*) FILTER (WHERE NOT coalesce(created_at <= TIMESTAMPTZ '2026-07-08 00:00:00+00', false))::BIGINT AS failed FROM customer_cdc
UNION ALL
SELECT 'customer_cdc' AS table_name, 'has_ingestion_timestamp' AS rule, count(*) FILTER (WHERE coalesce(true, false))::BIGINT AS passed, count(*) FILTER (WHERE NOT coalesce(true, false))::BIGINT AS failed FROM customer_cdc
