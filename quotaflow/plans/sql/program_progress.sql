-- Enrolments of plan employees with their totals.
WITH p AS (
  SELECT trim(employee_id) AS employee_id, nullif(trim(user_id), '') AS user_id FROM employee_plan
), e AS (
  SELECT user_id, max(employee_id) AS employee_id FROM p WHERE user_id IS NOT NULL GROUP BY 1
), n AS (
  SELECT e.employee_id, unnest(c.enrolments) AS x FROM crm_users c JOIN e USING (user_id)
), f AS (
  SELECT employee_id, x.program AS program, CASE WHEN x.completed_on IS NULL THEN 'In progress' ELSE 'Completed' END AS status,
         x.percent_complete AS percent_complete, x.start_date AS start_date, x.completed_on AS completed_on
  FROM n
)
SELECT *, count(program) OVER w AS assigned_programs, count(completed_on) OVER w AS completed_programs,
       avg(CAST(percent_complete AS DOUBLE)) OVER w AS mean_percent_complete,
       count(completed_on) OVER w || ' of ' || count(program) OVER w AS progress_label
FROM f WINDOW w AS (PARTITION BY employee_id)
