-- Daily events and distinct users per tool and action.
WITH u AS (
  SELECT DISTINCT ON (event_id) event_id, tool, action, company_type,
    regexp_replace(lower(trim(login)), '\.portal$', '') AS login,
    try_strptime(trim(created_at), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%m/%d/%Y %H:%M:%S', '%Y%m%d']) AS created,
    try_strptime(trim(deleted_at), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%m/%d/%Y %H:%M:%S', '%Y%m%d']) AS deleted
  FROM tool_usage
), ev AS (SELECT * FROM u WHERE created IS NOT NULL)
SELECT CAST(created AS DATE) AS day, tool, action, count(DISTINCT event_id) AS events, count(DISTINCT login) AS users
FROM ev GROUP BY ALL
