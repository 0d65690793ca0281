-- Clean usage events: one per event id with a parseable creation time.
WITH u AS (
  SELECT DISTINCT ON (event_id) event_id, tool, action, company_type,
    regexp_replace(lower(trim(login)), '\.portal$', '') AS login,
    try_strptime(trim(created_at), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%m/%d/%Y %H:%M:%S', '%Y%m%d']) AS created,
    try_strptime(trim(deleted_at), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%m/%d/%Y %H:%M:%S', '%Y%m%d']) AS deleted
  FROM tool_usage
), ev AS (SELECT * FROM u WHERE created IS NOT NULL)
SELECT event_id, tool, login,
  upper(substr(trim(company_type), 1, 1)) || lower(substr(trim(company_type), 2)) AS company_type,
  action, created AS created_at, deleted AS deleted_at
FROM ev
