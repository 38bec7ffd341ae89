-- Birth dates parsed from three text forms; present but invalid values flagged.
WITH t AS (SELECT customer_id, birth_date AS raw, trim(birth_date, ' ') AS v FROM customer_full_load),
p AS (
  SELECT customer_id, raw, v,
    CASE WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(v, '%Y-%m-%d')
         WHEN regexp_full_match(v, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(v, '%Y/%m/%d')
         WHEN regexp_full_match(v, '[0-9]{8}') THEN try_strptime(v, '%Y%m%d') END::DATE AS d
  FROM t
),
q AS (SELECT customer_id, raw, v, CASE WHEN year(d) >= 1 THEN d END AS bd FROM p)
SELECT customer_id, raw AS birth_date_raw, bd AS birth_date,
  coalesce(raw IS NOT NULL AND v <> '' AND bd IS NULL, false) AS birth_date_invalid
FROM q
