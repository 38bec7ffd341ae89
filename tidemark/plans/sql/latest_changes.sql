-- The ten newest change events by source change time.
SELECT Op, change_seq, commit_ts, customer_id, company_id, name, name_kana, email, phone, status, balance,
  birth_date, tags, created_at, updated_at
FROM customer_cdc ORDER BY updated_at DESC NULLS LAST, change_seq DESC, commit_ts DESC LIMIT 10
