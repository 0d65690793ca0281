-- Every roster employee by every exam code (as_of 2023-12-15).
WITH p AS (
  SELECT DISTINCT event_id, lower(trim(person_email)) AS person, exam_code, grade, exam_date, expires_on, created_at
  FROM exams WHERE lower(trim(grade)) = 'pass' AND person_email IS NOT NULL
), courses AS (SELECT DISTINCT exam_code AS course FROM exams WHERE exam_code IS NOT NULL),
lp AS (
  SELECT person, exam_code, exam_date, expires_on FROM p WHERE exam_date <= DATE '2023-12-15'
  QUALIFY row_number() OVER (PARTITION BY person, exam_code ORDER BY exam_date DESC, event_id DESC) = 1
)
SELECT r.employee_id, c.course, lp.exam_date AS last_completed, CAST(lp.exam_date IS NOT NULL AS INTEGER) AS completed,
  CAST(coalesce(lp.exam_date IS NOT NULL AND abs(date_diff('day', DATE '2023-12-15', lp.expires_on)) <= 90, false) AS INTEGER) AS remind
FROM org_roster r CROSS JOIN courses c
LEFT JOIN lp ON lp.person = lower(trim(r.email)) AND lp.exam_code = c.course
