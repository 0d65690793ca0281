-- Tool events and exam attempts per roster employee, 2023-09-16 to 2023-12-15.
WITH u AS (
  SELECT DISTINCT ON (event_id) event_id, tool, action, company_type,
    regexp_replace(lower(trim(login)), '\.portal$', '') AS login,
    try_strptime(trim(created_at), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%m/%d/%Y %H:%M:%S', '%Y%m%d']) AS created,
    try_strptime(trim(deleted_at), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%m/%d/%Y %H:%M:%S', '%Y%m%d']) AS deleted
  FROM tool_usage
), ev AS (SELECT * FROM u WHERE created IS NOT NULL), t AS (
  SELECT login, count(*) AS n FROM ev WHERE CAST(created AS DATE) BETWEEN DATE '2023-09-16' AND DATE '2023-12-15' GROUP BY login
), x AS (
  SELECT lower(trim(person_email)) AS person, count(DISTINCT event_id) AS n FROM exams
  WHERE exam_date BETWEEN DATE '2023-09-16' AND DATE '2023-12-15' AND person_email IS NOT NULL GROUP BY 1
)
SELECT r.employee_id, t.n AS tool_events, x.n AS exam_attempts
FROM org_roster r LEFT JOIN t ON t.login = lower(trim(r.email)) LEFT JOIN x ON x.person = lower(trim(r.email))
