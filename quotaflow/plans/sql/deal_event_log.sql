-- Create and close events per deal up to as_of (2023-12-15).
WITH s AS (SELECT deal_id, amount_usd, created_at, close_date, CASE WHEN regexp_matches(substr(trim(stage), 7, 1), '^[0-9]$') THEN CAST(substr(trim(stage), 7, 1) AS INTEGER) END AS st_number,
           CASE WHEN lower(trim(stage)) LIKE '%closed/won' OR lower(trim(stage)) LIKE '%credit' THEN 'Won'
                WHEN lower(trim(stage)) LIKE '%closed/lost' OR lower(trim(stage)) LIKE '%disqualified'
                  OR lower(trim(stage)) LIKE '%no decision' OR lower(trim(stage)) LIKE '%low capacity' THEN 'Lost'
                WHEN regexp_matches(substr(trim(stage), 7, 1), '^[0-7]$') THEN 'Open' END AS st_outcome FROM deals)
SELECT deal_id, 'Create' AS event, CAST(created_at AS DATE) AS event_date, amount_usd FROM s
WHERE CAST(created_at AS DATE) <= DATE '2023-12-15'
UNION ALL
SELECT deal_id, 'Close-Won', close_date, amount_usd FROM s WHERE st_outcome = 'Won' AND close_date <= DATE '2023-12-15'
UNION ALL
SELECT deal_id, 'Close-Loss', close_date, amount_usd FROM s WHERE st_outcome = 'Lost' AND close_date <= DATE '2023-12-15'
