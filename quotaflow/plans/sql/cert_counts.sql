-- Distinct passed exam codes per roster employee and issuer.
WITH p AS (
  SELECT DISTINCT event_id, lower(trim(person_email)) AS person, exam_code, grade, exam_date, expires_on, created_at
  FROM exams WHERE lower(trim(grade)) = 'pass' AND person_email IS NOT NULL
)
SELECT r.employee_id, split_part(p.exam_code, '-', 1) AS issuer, count(DISTINCT p.exam_code) AS cert_count
FROM p JOIN org_roster r ON lower(trim(r.email)) = p.person
GROUP BY ALL
