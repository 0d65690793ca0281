-- Deal and win statistics per partner.
WITH s AS (SELECT partner_id, amount_usd, date_diff('day', CAST(created_at AS DATE), close_date) AS days,
                  CASE WHEN regexp_matches(substr(trim(stage), 7, 1), '^[0-9]$') THEN CAST(substr(trim(stage), 7, 1) AS INTEGER) END AS st_number,
           CASE WHEN lower(trim(stage)) LIKE '%closed/won' OR lower(trim(stage)) LIKE '%credit' THEN 'Won'
                WHEN lower(trim(stage)) LIKE '%closed/lost' OR lower(trim(stage)) LIKE '%disqualified'
                  OR lower(trim(stage)) LIKE '%no decision' OR lower(trim(stage)) LIKE '%low capacity' THEN 'Lost'
                WHEN regexp_matches(substr(trim(stage), 7, 1), '^[0-7]$') THEN 'Open' END AS st_outcome FROM deals WHERE partner_id IS NOT NULL)
SELECT partner_id, count(*) AS deal_count,
  CAST(round(avg(amount_usd), 2) AS DECIMAL(20,2)) AS mean_usd,
  CAST(coalesce(sum(CASE WHEN st_outcome = 'Open' THEN amount_usd END), 0) AS DECIMAL(20,2)) AS open_usd,
  CAST(coalesce(sum(CASE WHEN st_outcome = 'Won' THEN amount_usd END), 0) AS DECIMAL(20,2)) AS won_usd,
  CAST(coalesce(sum(CASE WHEN st_outcome = 'Lost' THEN amount_usd END), 0) AS DECIMAL(20,2)) AS lost_usd,
  count(*) FILTER (WHERE st_outcome = 'Won') AS won_count,
  count(*) FILTER (WHERE st_outcome = 'Lost') AS lost_count,
  CAST(CASE WHEN count(*) FILTER (WHERE st_outcome IN ('Won', 'Lost')) > 0 THEN
       round(CAST(count(*) FILTER (WHERE st_outcome = 'Won') AS DECIMAL(20,0)) * 100
             / CAST(count(*) FILTER (WHERE st_outcome IN ('Won', 'Lost')) AS DECIMAL(20,0)), 2) END AS DECIMAL(5,2)) AS win_rate,
  CAST(round(avg(CASE WHEN st_outcome = 'Won' THEN CAST(days AS DECIMAL(12,0)) END), 2) AS DECIMAL(10,2)) AS mean_days_to_win
FROM s GROUP BY partner_id
