-- Each live customer with the ordered list of current addresses.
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
aev AS (
  SELECT *, coalesce(Op = 'D', false) AS is_del
  FROM address_cdc
  WHERE customer_id IS NOT NULL AND address_no IS NOT NULL AND updated_at IS NOT NULL
),
adl AS (SELECT customer_id, address_no, max(updated_at) AS del_at FROM aev WHERE is_del GROUP BY 1, 2),
aup AS (
  SELECT aev.* FROM aev LEFT JOIN adl USING (customer_id, address_no)
  WHERE NOT is_del AND (del_at IS NULL OR updated_at > del_at)
),
addr AS (
  SELECT customer_id, address_no,
    arg_max(kind, (updated_at, change_seq)) FILTER (WHERE kind IS NOT NULL) AS kind,
    arg_max(postal_code, (updated_at, change_seq)) FILTER (WHERE postal_code IS NOT NULL) AS postal_code,
    arg_max(prefecture, (updated_at, change_seq)) FILTER (WHERE prefecture IS NOT NULL) AS prefecture,
    arg_max(city, (updated_at, change_seq)) FILTER (WHERE city IS NOT NULL) AS city,
    arg_max(line1, (updated_at, change_seq)) FILTER (WHERE line1 IS NOT NULL) AS line1,
    arg_max(line2, (updated_at, change_seq)) FILTER (WHERE line2 IS NOT NULL) AS line2,
    arg_max(is_primary, (updated_at, change_seq)) FILTER (WHERE is_primary IS NOT NULL) AS is_primary,
    max(updated_at) AS updated_at
  FROM aup GROUP BY customer_id, address_no
),
lists AS (
  SELECT customer_id, list({'address_no': address_no, 'kind': kind, 'postal_code': postal_code, 'prefecture': prefecture, 'city': city} ORDER BY address_no) AS addresses
  FROM addr GROUP BY 1
)
SELECT c.customer_id, c.company_id, c.email, coalesce(l.addresses, []) AS addresses
FROM cur c LEFT JOIN lists l USING (customer_id)
