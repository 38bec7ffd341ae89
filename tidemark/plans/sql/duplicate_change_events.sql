-- Change sequence values delivered more than once.
SELECT change_seq, count(*)::BIGINT AS copies, count(DISTINCT file_name)::BIGINT AS files,
  count(DISTINCT (Op, customer_id, company_id, name, name_kana, email, phone, status, balance, birth_date,
                  tags, created_at, updated_at)) = 1 AS identical,
  min(commit_ts) AS first_commit_ts, max(commit_ts) AS last_commit_ts
FROM customer_cdc GROUP BY change_seq HAVING count(*) > 1
