-- Attempt numbering and expiry flag for every exam attempt (as_of 2023-12-15).
WITH e AS (
  SELECT DISTINCT event_id, lower(trim(person_email)) AS person, exam_code, grade, exam_date, expires_on, created_at
  FROM exams WHERE person_email IS NOT NULL
), n AS (
  SELECT *, split_part(exam_code, '-', 1) AS category,
    row_number() OVER (PARTITION BY person ORDER BY exam_date, event_id) AS attempt_no,
    row_number() OVER (PARTITION BY person, split_part(exam_code, '-', 1) ORDER BY exam_date, event_id) AS cat_no,
    min(exam_date) OVER (PARTITION BY person) AS first_date, max(exam_date) OVER (PARTITION BY person) AS latest_date
  FROM e
)
SELECT event_id, person, CAST(attempt_no AS INTEGER) AS attempt_no, first_date, latest_date,
  CAST(attempt_no = 1 AS INTEGER) AS first_ever, CAST(cat_no = 1 AS INTEGER) AS first_in_category,
  CAST(coalesce(expires_on <= DATE '2023-12-15', false) AS INTEGER) AS expired
FROM n
