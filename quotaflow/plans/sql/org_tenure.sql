-- Tenure figures per roster employee at 2023-12-15.
SELECT r.employee_id,
  CAST(date_diff('day', r.position_date, DATE '2023-12-15') AS INTEGER) AS days_in_position,
  CAST(date_diff('day', r.hire_date, DATE '2023-12-15') AS INTEGER) AS days_since_hire,
  CAST(round(CAST(date_diff('day', r.hire_date, DATE '2023-12-15') AS DECIMAL(12,2)) / 365.25, 2) AS DECIMAL(6,2)) AS years_of_service,
  NOT EXISTS (SELECT 1 FROM org_roster m WHERE m.manager_id = r.employee_id) AS is_individual
FROM org_roster r
