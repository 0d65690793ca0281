-- Creation-to-close days and band of every deal.
WITH s AS (SELECT deal_id, date_diff('day', CAST(created_at AS DATE), close_date) AS d, CASE WHEN regexp_matches(substr(trim(stage), 7, 1), '^[0-9]$') THEN CAST(substr(trim(stage), 7, 1) AS INTEGER) END AS st_number,
           CASE WHEN lower(trim(stage)) LIKE '%closed/won' OR lower(trim(stage)) LIKE '%credit' THEN 'Won'
                WHEN lower(trim(stage)) LIKE '%closed/lost' OR lower(trim(stage)) LIKE '%disqualified'
                  OR lower(trim(stage)) LIKE '%no decision' OR lower(trim(stage)) LIKE '%low capacity' THEN 'Lost'
                WHEN regexp_matches(substr(trim(stage), 7, 1), '^[0-7]$') THEN 'Open' END AS st_outcome FROM deals)
SELECT deal_id, CAST(d AS INTEGER) AS cycle_days,
  CAST(CASE WHEN st_outcome = 'Won' THEN d END AS INTEGER) AS won_cycle_days,
  CAST(CASE WHEN st_outcome = 'Lost' THEN d END AS INTEGER) AS lost_cycle_days,
  CASE WHEN d IS NULL THEN NULL WHEN d < 0 THEN '<0' WHEN d = 0 THEN '0' WHEN d <= 90 THEN '1-90'
       WHEN d <= 180 THEN '91-180' WHEN d <= 270 THEN '181-270' WHEN d <= 365 THEN '271-365' ELSE '>365' END AS cycle_band
FROM s
