-- Placeholders to NULL, then defaults for status and tags.
SELECT customer_id,
  CASE WHEN lower(trim(name, ' ' || chr(12288) || chr(9) || chr(13) || chr(10))) IN ('', 'n/a', '-', 'none', 'null') THEN NULL ELSE name END AS name,
  CASE WHEN lower(trim(email, ' ' || chr(12288) || chr(9) || chr(13) || chr(10))) IN ('', 'n/a', '-', 'none', 'null') THEN NULL ELSE email END AS email,
  CASE WHEN lower(trim(phone, ' ' || chr(12288) || chr(9) || chr(13) || chr(10))) IN ('', 'n/a', '-', 'none', 'null') THEN NULL ELSE phone END AS phone,
  coalesce(CASE WHEN lower(trim(status, ' ' || chr(12288) || chr(9) || chr(13) || chr(10))) IN ('', 'n/a', '-', 'none', 'null') THEN NULL ELSE status END, 'unknown') AS status,
  CASE WHEN lower(trim(birth_date, ' ' || chr(12288) || chr(9) || chr(13) || chr(10))) IN ('', 'n/a', '-', 'none', 'null') THEN NULL ELSE birth_date END AS birth_date,
  coalesce(tags, []::VARCHAR[]) AS tags
FROM customer_full_load
