-- Certification status per employee and required course (as_of 2023-12-15).
WITH p AS (
  SELECT DISTINCT event_id, lower(trim(person_email)) AS person, exam_code, grade, exam_date, expires_on, created_at
  FROM exams WHERE lower(trim(grade)) = 'pass' AND person_email IS NOT NULL
), req AS (SELECT * FROM (VALUES ('systems engineer', 'ACE-100', 90, 2), ('systems engineer', 'ARP-300', 180, 3)) t(role_key, course, grace_days, valid_years)),
lp AS (
  SELECT person, exam_code, max(exam_date) AS last_passed FROM p WHERE exam_date <= DATE '2023-12-15' GROUP BY ALL
), ever AS (SELECT DISTINCT person, exam_code FROM p),
st AS (
  SELECT r.employee_id, q.course, lp.last_passed, ever.person IS NOT NULL AS has_pass,
    date_diff('month', lp.last_passed, DATE '2023-12-15') AS m,
    q.grace_days, q.valid_years, coalesce(date_diff('day', r.hire_date, DATE '2023-12-15') <= q.grace_days, false) AS in_grace
  FROM org_roster r JOIN req q ON lower(trim(r.role)) = q.role_key
  LEFT JOIN lp ON lp.person = lower(trim(r.email)) AND lp.exam_code = q.course
  LEFT JOIN ever ON ever.person = lower(trim(r.email)) AND ever.exam_code = q.course
), s AS (
  SELECT *, CASE WHEN last_passed IS NULL AND in_grace THEN 'Onboarding' WHEN last_passed IS NULL THEN 'Incompleted'
                 WHEN m < valid_years * 12 - 3 THEN 'Completed' WHEN m <= valid_years * 12 THEN 'Expire soon' ELSE 'Expired' END AS status
  FROM st
)
SELECT employee_id, course, last_passed, CAST(m AS INTEGER) AS months_since, status FROM s
