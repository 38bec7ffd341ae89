-- Per company: live customers, balance total and strictly valid emails.
WITH ex AS (
  SELECT DISTINCT customer_id, company_id, name, name_kana, email, phone, status, balance, birth_date,
         tags, created_at, updated_at
  FROM customer_full_load WHERE customer_id IS NOT NULL
),
ev AS (
  SELECT customer_id, company_id, name, name_kana, email, phone, status, balance, birth_date, tags,
         created_at, updated_at, coalesce(Op = 'D', false) AS is_del, 1 AS src, change_seq
  FROM customer_cdc WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
  UNION ALL
  SELECT *, false, 0, NULL FROM ex
),
dl AS (SELECT customer_id, max(updated_at) AS del_at FROM ev WHERE is_del GROUP BY 1),
up AS (
  SELECT ev.*, (updated_at IS NOT NULL, updated_at, src, change_seq) AS o
  FROM ev LEFT JOIN dl USING (customer_id)
  WHERE NOT is_del AND (del_at IS NULL OR updated_at > del_at)
),
cur AS (
  SELECT customer_id,
    arg_max(company_id, (o, company_id)) FILTER (WHERE company_id IS NOT NULL) AS company_id,
    arg_max(name, (o, name)) FILTER (WHERE name IS NOT NULL) AS name,
    arg_max(name_kana, (o, name_kana)) FILTER (WHERE name_kana IS NOT NULL) AS name_kana,
    arg_max(email, (o, email)) FILTER (WHERE email IS NOT NULL) AS email,
    arg_max(phone, (o, phone)) FILTER (WHERE phone IS NOT NULL) AS phone,
    arg_max(status, (o, status)) FILTER (WHERE status IS NOT NULL) AS status,
    arg_max(balance, (o, balance)) FILTER (WHERE balance IS NOT NULL) AS balance,
    arg_max(birth_date, (o, birth_date)) FILTER (WHERE birth_date IS NOT NULL) AS birth_date,
    arg_max(tags, (o, tags)) FILTER (WHERE tags IS NOT NULL) AS tags,
    arg_max(created_at, (o, created_at)) FILTER (WHERE created_at IS NOT NULL) AS created_at,
    arg_max(updated_at, o) AS updated_at
  FROM up GROUP BY customer_id
),
per AS (
  SELECT company_id, count(*) AS n, sum(balance) AS total, count(*) FILTER (WHERE coalesce(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?'), false)) AS valid
  FROM cur GROUP BY 1
)
SELECT coalesce(c.company_id, p.company_id) AS company_id, c.company_code, coalesce(p.n, 0)::BIGINT AS live_customers,
  p.total::DECIMAL(22,2) AS total_balance, coalesce(p.valid, 0)::BIGINT AS valid_emails
FROM companies c FULL OUTER JOIN per p ON c.company_id = p.company_id
