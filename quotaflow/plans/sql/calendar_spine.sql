-- Won deals per fiscal month over the 24 fiscal months ending with as_of's month.
WITH now AS (SELECT fiscal_year AS y, fiscal_quarter AS q, fiscal_month AS m FROM fiscal_calendar WHERE date = DATE '2023-12-15'), months AS (
  SELECT DISTINCT fiscal_year, fiscal_month FROM fiscal_calendar, now
  WHERE fiscal_year * 12 + fiscal_month <= y * 12 + m AND fiscal_year * 12 + fiscal_month > y * 12 + m - 24
), won AS (
  SELECT c.fiscal_year, c.fiscal_month, count(*) AS n, sum(d.amount_usd) AS usd
  FROM deals d JOIN fiscal_calendar c ON d.close_date = c.date
  WHERE lower(trim(d.stage)) LIKE '%closed/won' OR lower(trim(d.stage)) LIKE '%credit'
  GROUP BY ALL
)
SELECT m.fiscal_year, m.fiscal_month, CAST(coalesce(w.n, 0) AS BIGINT) AS won_count,
       CAST(coalesce(w.usd, 0) AS DECIMAL(20,2)) AS won_usd
FROM months m LEFT JOIN won w USING (fiscal_year, fiscal_month)
