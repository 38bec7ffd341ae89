-- One version per distinct address upsert event, valid until the key's next event.
WITH ev AS (
  SELECT customer_id, address_no, change_seq, max(Op) AS Op, max(commit_ts) AS commit_ts, max(file_name) AS file_name, max(kind) AS kind, max(postal_code) AS postal_code, max(prefecture) AS prefecture, max(city) AS city, max(line1) AS line1, max(line2) AS line2, max(is_primary) AS is_primary, max(updated_at) AS updated_at,
    bool_or(coalesce(Op = 'D', false)) AS is_del
  FROM address_cdc WHERE customer_id IS NOT NULL AND address_no IS NOT NULL AND updated_at IS NOT NULL
  GROUP BY customer_id, address_no, change_seq
),
w AS (
  SELECT *,
    sum(CASE WHEN is_del THEN 1 ELSE 0 END) OVER (PARTITION BY customer_id, address_no ORDER BY updated_at, is_del, change_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS life,
    lead(updated_at) OVER (PARTITION BY customer_id, address_no ORDER BY updated_at, is_del, change_seq) AS valid_to
  FROM ev
),
v AS (
  SELECT *,
    last_value(CASE WHEN NOT is_del THEN kind END IGNORE NULLS) OVER (PARTITION BY customer_id, address_no, life ORDER BY updated_at, is_del, change_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v_kind,
    last_value(CASE WHEN NOT is_del THEN postal_code END IGNORE NULLS) OVER (PARTITION BY customer_id, address_no, life ORDER BY updated_at, is_del, change_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v_postal_code,
    last_value(CASE WHEN NOT is_del THEN prefecture END IGNORE NULLS) OVER (PARTITION BY customer_id, address_no, life ORDER BY updated_at, is_del, change_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v_prefecture,
    last_value(CASE WHEN NOT is_del THEN city END IGNORE NULLS) OVER (PARTITION BY customer_id, address_no, life ORDER BY updated_at, is_del, change_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v_city,
    last_value(CASE WHEN NOT is_del THEN line1 END IGNORE NULLS) OVER (PARTITION BY customer_id, address_no, life ORDER BY updated_at, is_del, change_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v_line1,
    last_value(CASE WHEN NOT is_del THEN line2 END IGNORE NULLS) OVER (PARTITION BY customer_id, address_no, life ORDER BY updated_at, is_del, change_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v_line2,
    last_value(CASE WHEN NOT is_del THEN is_primary END IGNORE NULLS) OVER (PARTITION BY customer_id, address_no, life ORDER BY updated_at, is_del, change_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v_is_primary
  FROM w
)
SELECT customer_id, address_no, change_seq, v_kind AS kind, v_postal_code AS postal_code, v_prefecture AS prefecture, v_city AS city, v_line1 AS line1, v_line2 AS line2, v_is_primary AS is_primary, updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM v WHERE NOT is_del
