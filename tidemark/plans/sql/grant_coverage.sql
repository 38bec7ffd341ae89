-- Per company, distinct principals that may read it, by type.
WITH ids AS (SELECT company_id FROM companies UNION SELECT company_id FROM access_grants),
g AS (
  SELECT company_id, count(DISTINCT principal) AS principals,
    count(DISTINCT principal) FILTER (WHERE principal_type = 'group') AS groups,
    count(DISTINCT principal) FILTER (WHERE principal_type = 'user') AS users,
    count(DISTINCT principal) FILTER (WHERE principal_type = 'recipient') AS recipients
  FROM access_grants GROUP BY 1
)
SELECT ids.company_id, ids.company_id IN (SELECT company_id FROM companies WHERE company_id IS NOT NULL) AS known,
  coalesce(principals, 0)::BIGINT AS principals, coalesce(groups, 0)::BIGINT AS groups,
  coalesce(users, 0)::BIGINT AS users, coalesce(recipients, 0)::BIGINT AS recipients
FROM ids LEFT JOIN g USING (company_id)
