-- Base revenue credit plus full-amount overlay rows.
WITH in_scope AS (
    SELECT * FROM deals
    WHERE trim(record_type) IN ('Standard', 'Partner Registration')
      AND (trim(transaction_type) IS NULL OR trim(transaction_type) <> 'Renewals')
      AND trim(theater) IS NOT NULL AND trim(theater) <> 'Renewals'
      AND close_date BETWEEN DATE '2021-02-01' AND DATE '2024-02-04'
),
kept AS (
    SELECT s.split_id, s.deal_id, s.owner_id,
           coalesce(nullif(trim(s.override_territory_id), ''), s.territory_id) AS territory_id,
           s.percent,
           CAST(round(d.amount_usd * s.percent * 0.01, 2) AS DECIMAL(20,2)) AS amount_usd,
           d.owner_id AS deal_owner_id, d.stage AS deal_stage, d.partner_sourced AS deal_partner_sourced,
           d.partner_id AS deal_partner_id
    FROM splits s JOIN in_scope d ON s.deal_id = d.deal_id
    WHERE lower(trim(s.split_type)) = 'revenue' AND NOT coalesce(s.deleted, false)
)
SELECT split_id, deal_id, owner_id, 'Base' AS credit_type, percent, amount_usd FROM kept
UNION ALL
SELECT s.split_id, s.deal_id, s.owner_id, 'Overlay', CAST(100 AS DECIMAL(5,2)), CAST(d.amount_usd AS DECIMAL(20,2))
FROM splits s JOIN in_scope d ON s.deal_id = d.deal_id
WHERE lower(trim(s.split_type)) = 'overlay' AND NOT coalesce(s.deleted, false)
