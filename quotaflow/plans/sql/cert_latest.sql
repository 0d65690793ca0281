-- Newest passed credential per person and credential (as_of 2023-12-15).
WITH p AS (
  SELECT DISTINCT event_id, lower(trim(person_email)) AS person, exam_code, grade, exam_date, expires_on, created_at
  FROM exams WHERE lower(trim(grade)) = 'pass' AND person_email IS NOT NULL
), c AS (
  SELECT *, CASE WHEN starts_with(exam_code, 'ACE-') THEN 'Associate' WHEN starts_with(exam_code, 'ARP-') THEN 'Professional'
                 WHEN starts_with(exam_code, 'EXP-') THEN 'Expert' WHEN starts_with(exam_code, 'CLD-') THEN 'Cloud' END AS credential
  FROM p WHERE exam_date <= DATE '2023-12-15'
), best AS (
  SELECT * FROM c WHERE credential IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY person, credential ORDER BY exam_date DESC, event_id DESC) = 1
), staff AS (SELECT DISTINCT lower(trim(email)) AS person FROM org_roster WHERE email IS NOT NULL)
SELECT b.person, b.credential, b.exam_code, b.exam_date, b.expires_on, s.person IS NOT NULL AS is_staff
FROM best b LEFT JOIN staff s ON b.person = s.person
WHERE s.person IS NULL OR b.exam_date >= DATE '2023-12-15' - INTERVAL 730 DAY
