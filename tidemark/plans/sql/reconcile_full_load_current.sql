-- Customers added, deleted or changed between the export and the current state.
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
lft AS (
  SELECT customer_id,
    arg_max(company_id, (updated_at IS NOT NULL, updated_at, company_id)) FILTER (WHERE company_id IS NOT NULL) AS company_id,
    arg_max(name, (updated_at IS NOT NULL, updated_at, name)) FILTER (WHERE name IS NOT NULL) AS name,
    arg_max(name_kana, (updated_at IS NOT NULL, updated_at, name_kana)) FILTER (WHERE name_kana IS NOT NULL) AS name_kana,
    arg_max(email, (updated_at IS NOT NULL, updated_at, email)) FILTER (WHERE email IS NOT NULL) AS email,
    arg_max(phone, (updated_at IS NOT NULL, updated_at, phone)) FILTER (WHERE phone IS NOT NULL) AS phone,
    arg_max(status, (updated_at IS NOT NULL, updated_at, status)) FILTER (WHERE status IS NOT NULL) AS status,
    arg_max(balance, (updated_at IS NOT NULL, updated_at, balance)) FILTER (WHERE balance IS NOT NULL) AS balance,
    arg_max(birth_date, (updated_at IS NOT NULL, updated_at, birth_date)) FILTER (WHERE birth_date IS NOT NULL) AS birth_date,
    arg_max(tags, (updated_at IS NOT NULL, updated_at, tags)) FILTER (WHERE tags IS NOT NULL) AS tags,
    arg_max(created_at, (updated_at IS NOT NULL, updated_at, created_at)) FILTER (WHERE created_at IS NOT NULL) AS created_at
  FROM ex GROUP BY customer_id
),
j AS (
  SELECT coalesce(l.customer_id, r.customer_id) AS customer_id, l.customer_id IS NOT NULL AS has_l, r.customer_id IS NOT NULL AS has_r,
    list_filter([CASE WHEN l.company_id IS NOT DISTINCT FROM r.company_id THEN NULL ELSE 'company_id' END, CASE WHEN l.name IS NOT DISTINCT FROM r.name THEN NULL ELSE 'name' END, CASE WHEN l.name_kana IS NOT DISTINCT FROM r.name_kana THEN NULL ELSE 'name_kana' END, CASE WHEN l.email IS NOT DISTINCT FROM r.email THEN NULL ELSE 'email' END, CASE WHEN l.phone IS NOT DISTINCT FROM r.phone THEN NULL ELSE 'phone' END, CASE WHEN l.status IS NOT DISTINCT FROM r.status THEN NULL ELSE 'status' END, CASE WHEN l.balance IS NOT DISTINCT FROM r.balance THEN NULL ELSE 'balance' END, CASE WHEN l.birth_date IS NOT DISTINCT FROM r.birth_date THEN NULL ELSE 'birth_date' END, CASE WHEN l.tags IS NOT DISTINCT FROM r.tags THEN NULL ELSE 'tags' END, CASE WHEN l.created_at IS NOT DISTINCT FROM r.created_at THEN NULL ELSE 'created_at' END], lambda x: x IS NOT NULL) AS diffs
  FROM lft l FULL OUTER JOIN cur r USING (customer_id)
)
SELECT customer_id,
  CASE WHEN NOT has_l THEN 'added' WHEN NOT has_r THEN 'deleted' ELSE 'changed' END AS change,
  CASE WHEN has_l AND has_r THEN diffs ELSE []::VARCHAR[] END AS changed_columns
FROM j WHERE NOT has_l OR NOT has_r OR len(diffs) > 0
