-- Evaluations on loan per day, from shipment to completion or the reporting date.
WITH loans AS (SELECT unnest(evaluations) AS e FROM accounts), spans AS (
  SELECT e.shipped_on AS first_day, coalesce(e.completed_on, DATE '2023-12-15') AS last_day FROM loans
), days AS (
  SELECT first_day, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS date
  FROM spans WHERE first_day <= last_day
)
SELECT date, count(*) AS on_loan, count(*) FILTER (date = first_day) AS started FROM days GROUP BY date
