-- Every change row tagged for archiving when committed before 2026-07-01 minus 90 days.
SELECT Op, change_seq, commit_ts, file_name, customer_id, company_id, name, name_kana, email, phone,
  status, balance, birth_date, tags, created_at, updated_at,
  CASE WHEN commit_ts < TIMESTAMPTZ '2026-04-02 00:00:00+00' THEN 'archive' ELSE 'keep' END AS tier,
  CAST(timezone('UTC', commit_ts) AS DATE) AS commit_date
FROM customer_cdc
