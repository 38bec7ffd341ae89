-- One current address per customer, preferring a primary flag, then the lowest number.
WITH aev AS (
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
)
SELECT customer_id,
  arg_min_null(address_no, (NOT coalesce(is_primary, false), address_no)) AS address_no,
  arg_min_null(postal_code, (NOT coalesce(is_primary, false), address_no)) AS postal_code,
  arg_min_null(prefecture, (NOT coalesce(is_primary, false), address_no)) AS prefecture,
  arg_min_null(city, (NOT coalesce(is_primary, false), address_no)) AS city,
  arg_min_null(coalesce(is_primary, false), (NOT coalesce(is_primary, false), address_no)) AS flagged
FROM addr GROUP BY customer_id
