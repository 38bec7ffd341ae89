-- Change rows committed strictly after the mark 2026-06-01 00:00 UTC, every column unchanged.
SELECT Op, change_seq, commit_ts, file_name, customer_id, company_id, name, name_kana, email, phone,
  status, balance, birth_date, tags, created_at, updated_at
FROM customer_cdc WHERE commit_ts > TIMESTAMPTZ '2026-06-01 00:00:00+00'
