-- Loose and strict email checks on every distinct exported email value.
SELECT email, count(*)::BIGINT AS rows, email LIKE '%@%' AS loose_valid,
  coalesce(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?'), false) AS strict_valid
FROM customer_full_load GROUP BY email
