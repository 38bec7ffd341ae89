-- Current state of each live address, keyed by (customer_id, address_no).
WITH ev AS (
  SELECT *, coalesce(Op = 'D', false) AS is_del
  FROM address_cdc
  WHERE customer_id IS NOT NULL AND address_no IS NOT NULL AND updated_at IS NOT NULL
),
dl AS (SELECT customer_id, address_no, max(updated_at) AS del_at FROM ev WHERE is_del GROUP BY 1, 2),
up AS (
  SELECT ev.* FROM ev LEFT JOIN dl USING (customer_id, address_no)
  WHERE NOT is_del AND (del_at IS NULL OR updated_at > del_at)
)
SELECT customer_id, address_no,
  arg_max(kind, (updated_at, change_seq)) FILTER (WHERE kind IS NOT NULL) AS kind,
  arg_max(postal_code, (updated_at, change_seq)) FILTER (WHERE postal_code IS NOT NULL) AS postal_code,
  arg_max(prefecture, (updated_at, change_seq)) FILTER (WHERE prefecture IS NOT NULL) AS prefecture,
  arg_max(city, (updated_at, change_seq)) FILTER (WHERE city IS NOT NULL) AS city,
  arg_max(line1, (updated_at, change_seq)) FILTER (WHERE line1 IS NOT NULL) AS line1,
  arg_max(line2, (updated_at, change_seq)) FILTER (WHERE line2 IS NOT NULL) AS line2,
  arg_max(is_primary, (updated_at, change_seq)) FILTER (WHERE is_primary IS NOT NULL) AS is_primary,
  max(updated_at) AS updated_at
FROM up
GROUP BY customer_id, address_no
