-- Working sessions per login: events at most 30 minutes after the one before.
WITH u AS (
  SELECT DISTINCT ON (event_id) event_id, tool, regexp_replace(lower(trim(login)), '\.portal$', '') AS login,
    try_strptime(trim(created_at), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%m/%d/%Y %H:%M:%S', '%Y%m%d']) AS created
  FROM tool_usage
), gaps AS (
  SELECT *, coalesce(created > lag(created) OVER w + INTERVAL 30 MINUTE, false) AS apart
  FROM u WHERE created IS NOT NULL AND login <> '' WINDOW w AS (PARTITION BY login ORDER BY created)
), numbered AS (
  SELECT *, sum(CAST(apart AS INTEGER)) OVER (PARTITION BY login ORDER BY created ROWS UNBOUNDED PRECEDING) AS n FROM gaps
)
SELECT login, min(created) AS started_at, max(created) AS ended_at, count(*) AS events, count(DISTINCT tool) AS tools
FROM numbered GROUP BY login, n
