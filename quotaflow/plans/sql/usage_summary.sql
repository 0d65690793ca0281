-- Last use and count per user and action, with session minutes per user.
WITH u AS (
  SELECT DISTINCT ON (event_id) event_id, tool, action, company_type,
    regexp_replace(lower(trim(login)), '\.portal$', '') AS login,
    try_strptime(trim(created_at), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%m/%d/%Y %H:%M:%S', '%Y%m%d']) AS created,
    try_strptime(trim(deleted_at), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%m/%d/%Y %H:%M:%S', '%Y%m%d']) AS deleted
  FROM tool_usage
), ev AS (SELECT * FROM u WHERE created IS NOT NULL), e AS (SELECT * FROM ev WHERE login IS NOT NULL),
mins AS (
  SELECT login, sum(CASE WHEN deleted > created THEN date_diff('minute', created, deleted) ELSE 0 END) AS session_minutes
  FROM e GROUP BY login
)
SELECT e.login, e.action, max(e.created) AS last_used, count(DISTINCT e.event_id) AS action_count,
       CAST(any_value(m.session_minutes) AS BIGINT) AS session_minutes
FROM e JOIN mins m USING (login) GROUP BY e.login, e.action
