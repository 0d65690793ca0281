-- Latest pass date per person for each listed course.
WITH p AS (
  SELECT DISTINCT event_id, lower(trim(person_email)) AS person, exam_code, grade, exam_date, expires_on, created_at
  FROM exams WHERE lower(trim(grade)) = 'pass' AND person_email IS NOT NULL
)
SELECT person,
  max(exam_date) FILTER (WHERE exam_code = 'ACE-100') AS ace_100, max(exam_date) FILTER (WHERE exam_code = 'ACE-200') AS ace_200,
  max(exam_date) FILTER (WHERE exam_code = 'ARP-300') AS arp_300, max(exam_date) FILTER (WHERE exam_code = 'EXP-400') AS exp_400,
  max(exam_date) FILTER (WHERE exam_code = 'CLD-150') AS cld_150
FROM p WHERE exam_code IN ('ACE-100', 'ACE-200', 'ARP-300', 'EXP-400', 'CLD-150')
GROUP BY person
