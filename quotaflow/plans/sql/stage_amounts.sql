-- Pipeline and bookings amounts per kept revenue split.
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
k AS (SELECT *, coalesce(amount_usd, 0.00) AS amt, CASE WHEN regexp_matches(substr(trim(deal_stage), 7, 1), '^[0-9]$') THEN CAST(substr(trim(deal_stage), 7, 1) AS INTEGER) END AS st_number,
           CASE WHEN lower(trim(deal_stage)) LIKE '%closed/won' OR lower(trim(deal_stage)) LIKE '%credit' THEN 'Won'
                WHEN lower(trim(deal_stage)) LIKE '%closed/lost' OR lower(trim(deal_stage)) LIKE '%disqualified'
                  OR lower(trim(deal_stage)) LIKE '%no decision' OR lower(trim(deal_stage)) LIKE '%low capacity' THEN 'Lost'
                WHEN regexp_matches(substr(trim(deal_stage), 7, 1), '^[0-7]$') THEN 'Open' END AS st_outcome,
             coalesce(lower(trim(deal_partner_sourced)) IN ('true', 'yes', 't'), false) AS partner
      FROM kept)
SELECT split_id,
  CAST(CASE WHEN st_outcome = 'Open' THEN amt ELSE 0 END AS DECIMAL(20,2)) AS open_usd,
  CAST(CASE WHEN st_outcome = 'Open' AND st_number BETWEEN 0 AND 3 THEN amt ELSE 0 END AS DECIMAL(20,2)) AS early_usd,
  CAST(CASE WHEN st_outcome = 'Open' AND st_number BETWEEN 4 AND 5 THEN amt ELSE 0 END AS DECIMAL(20,2)) AS advanced_usd,
  CAST(CASE WHEN st_outcome = 'Open' AND st_number BETWEEN 6 AND 7 THEN amt ELSE 0 END AS DECIMAL(20,2)) AS commit_usd,
  CAST(CASE WHEN st_outcome = 'Won' THEN amt ELSE 0 END AS DECIMAL(20,2)) AS booked_usd,
  CAST(CASE WHEN st_outcome = 'Lost' THEN amt ELSE 0 END AS DECIMAL(20,2)) AS lost_usd,
  CAST(CASE WHEN st_outcome = 'Open' AND partner THEN amt ELSE 0 END AS DECIMAL(20,2)) AS partner_open_usd,
  CAST(CASE WHEN st_outcome = 'Won' AND partner THEN amt ELSE 0 END AS DECIMAL(20,2)) AS partner_booked_usd,
  CAST(coalesce(st_outcome = 'Won', false) AS INTEGER) AS won_flag,
  CAST(coalesce(st_outcome = 'Lost', false) AS INTEGER) AS lost_flag
FROM k
