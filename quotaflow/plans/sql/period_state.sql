-- Closed / Current / Open state of each deal's close quarter, half and year.
WITH now AS (SELECT fiscal_year AS y, fiscal_quarter AS q, fiscal_month AS m FROM fiscal_calendar WHERE date = DATE '2023-12-15')
SELECT d.deal_id,
  CASE WHEN c.fiscal_year * 4 + c.fiscal_quarter < n.y * 4 + n.q THEN 'Closed'
       WHEN c.fiscal_year * 4 + c.fiscal_quarter = n.y * 4 + n.q THEN 'Current' ELSE 'Open' END AS quarter_state,
  CASE WHEN c.fiscal_year < n.y THEN 'Closed' WHEN c.fiscal_year > n.y THEN 'Open'
       WHEN c.fiscal_month <= 6 AND n.m > 6 THEN 'Closed' ELSE 'Current' END AS half_state,
  CASE WHEN c.fiscal_year < n.y THEN 'Closed' WHEN c.fiscal_year = n.y THEN 'Current' ELSE 'Open' END AS year_state
FROM deals d JOIN fiscal_calendar c ON d.close_date = c.date CROSS JOIN now n
