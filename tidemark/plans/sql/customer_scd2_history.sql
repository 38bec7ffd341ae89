-- Copies of a change merge column by column; one version per distinct upsert event, valid until the key's next event.
WITH ev AS (
  SELECT customer_id, change_seq, max(Op) AS Op, max(commit_ts) AS commit_ts, max(file_name) AS file_name, max(company_id) AS company_id, max(name) AS name, max(name_kana) AS name_kana, max(email) AS email, max(phone) AS phone, max(status) AS status, max(balance) AS balance, max(birth_date) AS birth_date, max(tags) AS tags, max(created_at) AS created_at, max(updated_at) AS updated_at,
    bool_or(coalesce(Op = 'D', false)) AS is_del
  FROM customer_cdc WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
  GROUP BY customer_id, change_seq
),
w AS (
  SELECT *,
    sum(CASE WHEN is_del THEN 1 ELSE 0 END) OVER (PARTITION BY customer_id ORDER BY updated_at, is_del, change_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS life,
    lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at, is_del, change_seq) AS valid_to
  FROM ev
),
v AS (
  SELECT *,
    last_value(CASE WHEN NOT is_del THEN company_id END IGNORE NULLS) OVER (PARTITION BY customer_id, life ORDER BY updated_at, is_del, change_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v_company_id,
    last_value(CASE WHEN NOT is_del THEN name END IGNORE NULLS) OVER (PARTITION BY customer_id, life ORDER BY updated_at, is_del, change_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v_name,
    last_value(CASE WHEN NOT is_del THEN email END IGNORE NULLS) OVER (PARTITION BY customer_id, life ORDER BY updated_at, is_del, change_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v_email,
    last_value(CASE WHEN NOT is_del THEN phone END IGNORE NULLS) OVER (PARTITION BY customer_id, life ORDER BY updated_at, is_del, change_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v_phone,
    last_value(CASE WHEN NOT is_del THEN status END IGNORE NULLS) OVER (PARTITION BY customer_id, life ORDER BY updated_at, is_del, change_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v_status,
    last_value(CASE WHEN NOT is_del THEN balance END IGNORE NULLS) OVER (PARTITION BY customer_id, life ORDER BY updated_at, is_del, change_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v_balance
  FROM w
)
SELECT customer_id, change_seq, v_company_id AS company_id, v_name AS name, v_email AS email, v_phone AS phone, v_status AS status, v_balance AS balance, updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM v WHERE NOT is_del
