-- Technical-detail requirement and completeness per deal.
WITH s AS (
  SELECT deal_id, amount_usd, technical_win_state, partner_engagement, next_steps_at,
         CASE WHEN regexp_matches(substr(trim(stage), 7, 1), '^[0-9]$') THEN CAST(substr(trim(stage), 7, 1) AS INTEGER) END AS st_number,
           CASE WHEN lower(trim(stage)) LIKE '%closed/won' OR lower(trim(stage)) LIKE '%credit' THEN 'Won'
                WHEN lower(trim(stage)) LIKE '%closed/lost' OR lower(trim(stage)) LIKE '%disqualified'
                  OR lower(trim(stage)) LIKE '%no decision' OR lower(trim(stage)) LIKE '%low capacity' THEN 'Lost'
                WHEN regexp_matches(substr(trim(stage), 7, 1), '^[0-7]$') THEN 'Open' END AS st_outcome,
         CASE WHEN regexp_matches(substr(trim(stage_before_close), 7, 1), '^[0-9]$')
              THEN CAST(substr(trim(stage_before_close), 7, 1) AS INTEGER) END AS before_n
  FROM deals
), r AS (
  SELECT *, coalesce(amount_usd >= 250000 AND ((st_outcome = 'Open' AND st_number BETWEEN 3 AND 7)
                     OR (st_outcome IN ('Won', 'Lost') AND before_n >= 3)), false) AS req
  FROM s
)
SELECT deal_id, CAST(req AS INTEGER) AS detail_required,
  CASE WHEN req THEN CAST(coalesce(trim(technical_win_state), '') <> '' AND coalesce(trim(partner_engagement), '') <> ''
                          AND next_steps_at IS NOT NULL AS INTEGER) END AS detail_complete
FROM r
