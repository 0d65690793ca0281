-- Fiscal offsets of each deal's close from as_of (2023-12-15).
WITH now AS (SELECT fiscal_year AS y, fiscal_quarter AS q, fiscal_month AS m FROM fiscal_calendar WHERE date = DATE '2023-12-15'), o AS (
  SELECT d.deal_id, c.fiscal_year - n.y AS yo, (c.fiscal_year * 4 + c.fiscal_quarter) - (n.y * 4 + n.q) AS qo,
         (c.fiscal_year * 12 + c.fiscal_month) - (n.y * 12 + n.m) AS mo
  FROM deals d JOIN fiscal_calendar c ON d.close_date = c.date CROSS JOIN now n
)
SELECT deal_id, CAST(yo AS INTEGER) AS year_offset, CAST(qo AS INTEGER) AS quarter_offset, CAST(mo AS INTEGER) AS month_offset,
  CASE WHEN qo = 0 THEN 'This quarter' WHEN qo < 0 THEN 'Last ' || CAST(-qo AS VARCHAR) || ' quarter' ELSE 'Next ' || CAST(qo AS VARCHAR) || ' quarter' END AS quarter_label,
  CASE WHEN yo = 0 THEN 'This year' WHEN yo < 0 THEN 'Last ' || CAST(-yo AS VARCHAR) || ' year' ELSE 'Next ' || CAST(yo AS VARCHAR) || ' year' END AS year_label
FROM o
