-- Repeat business per partner and customer account.
WITH d AS (
  SELECT partner_id, account_id, close_date, deal_id FROM deals
  WHERE partner_id IS NOT NULL AND account_id IS NOT NULL AND amount_usd > 0 AND close_date IS NOT NULL
), n AS (
  SELECT *, row_number() OVER (PARTITION BY partner_id, account_id ORDER BY close_date, deal_id) AS rn,
         count(*) OVER (PARTITION BY partner_id, account_id) AS cnt,
         count(*) OVER (PARTITION BY partner_id) AS pcnt
  FROM d
)
SELECT partner_id, account_id, cnt AS deal_count, cnt >= 2 AS is_repeat,
       max(CASE WHEN rn = 2 OR (cnt = 1 AND rn = 1) THEN close_date END) AS second_date,
       max(pcnt) = 1 AS single_deal_partner
FROM n GROUP BY partner_id, account_id, cnt
