-- Deal count and amount per fiscal month and forecast category.
WITH in_scope AS (
    SELECT * FROM deals
    WHERE trim(record_type) IN ('Standard', 'Partner Registration')
      AND (trim(transaction_type) IS NULL OR trim(transaction_type) <> 'Renewals')
      AND trim(theater) IS NOT NULL AND trim(theater) <> 'Renewals'
      AND close_date BETWEEN DATE '2021-02-01' AND DATE '2024-02-04'
)
SELECT c.fiscal_year, c.fiscal_month, trim(d.forecast_category) AS category,
       count(*) AS deal_count, CAST(coalesce(sum(d.amount_usd), 0) AS DECIMAL(20,2)) AS amount_usd
FROM in_scope d JOIN fiscal_calendar c ON d.close_date = c.date
WHERE d.forecast_category IS NOT NULL
GROUP BY ALL
