-- Deal-id-or-NULL markers per kept split.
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
),
k AS (SELECT *, CASE WHEN regexp_matches(substr(trim(deal_stage), 7, 1), '^[0-9]$') THEN CAST(substr(trim(deal_stage), 7, 1) AS INTEGER) END AS st_number,
           CASE WHEN lower(trim(deal_stage)) LIKE '%closed/won' OR lower(trim(deal_stage)) LIKE '%credit' THEN 'Won'
                WHEN lower(trim(deal_stage)) LIKE '%closed/lost' OR lower(trim(deal_stage)) LIKE '%disqualified'
                  OR lower(trim(deal_stage)) LIKE '%no decision' OR lower(trim(deal_stage)) LIKE '%low capacity' THEN 'Lost'
                WHEN regexp_matches(substr(trim(deal_stage), 7, 1), '^[0-7]$') THEN 'Open' END AS st_outcome FROM kept)
SELECT split_id,
  CASE WHEN st_outcome = 'Won' THEN deal_id END AS won_marker,
  CASE WHEN st_outcome = 'Lost' THEN deal_id END AS lost_marker,
  CASE WHEN st_outcome IN ('Won', 'Lost') THEN deal_id END AS closed_marker,
  CASE WHEN st_outcome = 'Open' THEN deal_id END AS open_marker,
  CASE WHEN st_outcome = 'Won' AND deal_partner_id IS NOT NULL THEN deal_id END AS partner_won_marker
FROM k
