-- Every clean usage event with the newest live contact of its login.
WITH u AS (
  SELECT DISTINCT ON (event_id) event_id, tool, action, company_type,
    regexp_replace(lower(trim(login)), '\.portal$', '') AS login,
    try_strptime(trim(created_at), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%m/%d/%Y %H:%M:%S', '%Y%m%d']) AS created
  FROM tool_usage
), k AS (
  SELECT lower(trim(email)) AS e, contact_id, concat_ws(' ', trim(first_name), trim(last_name)) AS contact_name, email AS contact_email, account_id
  FROM contacts WHERE email IS NOT NULL AND NOT coalesce(deleted, false)
  QUALIFY row_number() OVER (PARTITION BY lower(trim(email)) ORDER BY created_at DESC, contact_id DESC) = 1
)
SELECT event_id, tool, login, upper(substr(trim(company_type), 1, 1)) || lower(substr(trim(company_type), 2)) AS company_type,
       action, created AS created_at, contact_id, contact_name, contact_email, account_id AS partner_id
FROM u LEFT JOIN k ON u.login = k.e WHERE created IS NOT NULL
