-- Fiscal labels of every deal's close date.
SELECT d.deal_id,
  CASE WHEN c.fiscal_year IS NOT NULL THEN 'FY' || lpad(CAST(c.fiscal_year % 100 AS VARCHAR), 2, '0') END AS fiscal_year,
  CASE WHEN c.fiscal_year IS NOT NULL THEN 'FY' || lpad(CAST(c.fiscal_year % 100 AS VARCHAR), 2, '0') || ' Q' || CAST(c.fiscal_quarter AS VARCHAR) END AS fiscal_quarter,
  CASE WHEN c.fiscal_month <= 6 THEN '1H' WHEN c.fiscal_month IS NOT NULL THEN '2H' END AS half,
  make_date(c.fiscal_year, c.fiscal_month, 1) AS month_start,
  strftime(make_date(c.fiscal_year, c.fiscal_month, 1) + INTERVAL 1 MONTH, '%b %Y') AS month_label
FROM deals d LEFT JOIN fiscal_calendar c ON d.close_date = c.date
