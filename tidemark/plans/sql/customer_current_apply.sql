-- Current state of each live customer: deletes applied, NULL updates ignored.
WITH ev AS (
  SELECT *, coalesce(Op = 'D', false) AS is_del
  FROM customer_cdc
  WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
),
dl AS (SELECT customer_id, max(updated_at) AS del_at FROM ev WHERE is_del GROUP BY 1),
up AS (
  SELECT ev.* FROM ev LEFT JOIN dl USING (customer_id)
  WHERE NOT is_del AND (del_at IS NULL OR updated_at > del_at)
)
SELECT customer_id,
  arg_max(company_id, (updated_at, change_seq)) FILTER (WHERE company_id IS NOT NULL) AS company_id,
  arg_max(name, (updated_at, change_seq)) FILTER (WHERE name IS NOT NULL) AS name,
  arg_max(name_kana, (updated_at, change_seq)) FILTER (WHERE name_kana IS NOT NULL) AS name_kana,
  arg_max(email, (updated_at, change_seq)) FILTER (WHERE email IS NOT NULL) AS email,
  arg_max(phone, (updated_at, change_seq)) FILTER (WHERE phone IS NOT NULL) AS phone,
  arg_max(status, (updated_at, change_seq)) FILTER (WHERE status IS NOT NULL) AS status,
  arg_max(balance, (updated_at, change_seq)) FILTER (WHERE balance IS NOT NULL) AS balance,
  arg_max(birth_date, (updated_at, change_seq)) FILTER (WHERE birth_date IS NOT NULL) AS birth_date,
  arg_max(tags, (updated_at, change_seq)) FILTER (WHERE tags IS NOT NULL) AS tags,
  arg_max(created_at, (updated_at, change_seq)) FILTER (WHERE created_at IS NOT NULL) AS created_at,
  max(updated_at) AS updated_at
FROM up
GROUP BY customer_id
