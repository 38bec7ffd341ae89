-- Transitions of normalized status between consecutive versions of one life.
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
    last_value(CASE WHEN NOT is_del THEN status END IGNORE NULLS) OVER (PARTITION BY customer_id, life ORDER BY updated_at, is_del, change_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v_status
  FROM w
)
, vs AS (
  SELECT customer_id, life, updated_at, is_del, change_seq,
    CASE WHEN v_status IS NULL OR lower(trim(v_status)) IN ('', 'n/a') THEN 'unknown' ELSE lower(trim(v_status)) END AS s
  FROM v WHERE NOT is_del
),
p AS (
  SELECT s, lag(s) OVER (PARTITION BY customer_id, life ORDER BY updated_at, is_del, change_seq) AS prev FROM vs
)
SELECT prev AS from_status, s AS to_status, count(*)::BIGINT AS transitions
FROM p WHERE prev IS NOT NULL AND prev <> s GROUP BY 1, 2
