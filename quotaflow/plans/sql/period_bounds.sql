-- First and last day, first month and day count of every fiscal quarter.
SELECT fiscal_year, fiscal_quarter, min(date) AS first_day, max(date) AS last_day,
       min(fiscal_month) AS first_month, count(*) AS day_count
FROM fiscal_calendar GROUP BY fiscal_year, fiscal_quarter
