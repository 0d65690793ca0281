-- Kept revenue splits of in-scope deals with the deal's name, account, stage, forecast and close date.
WITH in_scope AS (
    SELECT * FROM deals
    WHERE trim(record_type) IN ('Standard', 'Partner Registration')
      AND (trim(transaction_type) IS NULL OR trim(transaction_type) <> 'Renewals')
      AND trim(theater) IS NOT NULL AND trim(theater) <> 'Renewals'
      AND close_date BETWEEN DATE '2021-02-01' AND DATE '2024-02-04'
)
SELECT s.split_id, s.deal_id, s.owner_id,
       coalesce(nullif(trim(s.override_territory_id), ''), s.territory_id) AS territory_id,
       s.percent,
       CAST(round(d.amount_usd * s.percent * 0.01, 2) AS DECIMAL(20,2)) AS amount_usd,
       d.name, d.account_id, d.stage, d.forecast_category, d.close_date
FROM splits s JOIN in_scope d ON s.deal_id = d.deal_id
WHERE lower(trim(s.split_type)) = 'revenue' AND NOT coalesce(s.deleted, false)
