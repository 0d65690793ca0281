-- First use, fiscal cohort and event count per user and tool.
WITH u AS (
  SELECT DISTINCT ON (event_id) event_id, tool, action, company_type,
    regexp_replace(lower(trim(login)), '\.portal$', '') AS login,
    try_strptime(trim(created_at), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%m/%d/%Y %H:%M:%S', '%Y%m%d']) AS created,
    try_strptime(trim(deleted_at), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%m/%d/%Y %H:%M:%S', '%Y%m%d']) AS deleted
  FROM tool_usage
), ev AS (SELECT * FROM u WHERE created IS NOT NULL), g AS (
  SELECT login, tool, min(CAST(created AS DATE)) AS first_date, count(DISTINCT event_id) AS event_count
  FROM ev WHERE login IS NOT NULL GROUP BY ALL
)
SELECT g.login, g.tool, g.first_date,
  CASE WHEN c.fiscal_year IS NOT NULL THEN 'FY' || lpad(CAST(c.fiscal_year % 100 AS VARCHAR), 2, '0') || ' Q' || CAST(c.fiscal_quarter AS VARCHAR) END AS cohort,
  g.event_count
FROM g LEFT JOIN fiscal_calendar c ON g.first_date = c.date
