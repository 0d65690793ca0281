-- Weekly stage movement of each deal (cutoff 2023-12-08).
WITH snap AS (
  SELECT deal_id, stage, forecast_category, close_date, amount FROM deal_history
  WHERE created_at IS NOT NULL AND CAST(created_at AS DATE) <= DATE '2023-12-08'
  QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY created_at DESC, version_id DESC) = 1
), j AS (
  SELECT d.deal_id, d.close_date, d.amount_usd, s.deal_id AS sid,
         CASE WHEN regexp_matches(substr(trim(d.stage), 7, 1), '^[0-9]$') THEN CAST(substr(trim(d.stage), 7, 1) AS INTEGER) END AS now_number,
           CASE WHEN lower(trim(d.stage)) LIKE '%closed/won' OR lower(trim(d.stage)) LIKE '%credit' THEN 'Won'
                WHEN lower(trim(d.stage)) LIKE '%closed/lost' OR lower(trim(d.stage)) LIKE '%disqualified'
                  OR lower(trim(d.stage)) LIKE '%no decision' OR lower(trim(d.stage)) LIKE '%low capacity' THEN 'Lost'
                WHEN regexp_matches(substr(trim(d.stage), 7, 1), '^[0-7]$') THEN 'Open' END AS now_outcome, CASE WHEN regexp_matches(substr(trim(s.stage), 7, 1), '^[0-9]$') THEN CAST(substr(trim(s.stage), 7, 1) AS INTEGER) END AS was_number,
           CASE WHEN lower(trim(s.stage)) LIKE '%closed/won' OR lower(trim(s.stage)) LIKE '%credit' THEN 'Won'
                WHEN lower(trim(s.stage)) LIKE '%closed/lost' OR lower(trim(s.stage)) LIKE '%disqualified'
                  OR lower(trim(s.stage)) LIKE '%no decision' OR lower(trim(s.stage)) LIKE '%low capacity' THEN 'Lost'
                WHEN regexp_matches(substr(trim(s.stage), 7, 1), '^[0-7]$') THEN 'Open' END AS was_outcome
  FROM deals d LEFT JOIN snap s ON d.deal_id = s.deal_id
), m AS (
  SELECT *, CASE WHEN now_outcome = 'Won' AND close_date >= DATE '2023-12-08' THEN 'Won'
                 WHEN now_outcome = 'Lost' AND close_date >= DATE '2023-12-08' THEN 'Loss'
                 WHEN sid IS NULL THEN 'New'
                 WHEN now_number > was_number THEN 'Advanced'
                 WHEN now_number < was_number THEN 'Setback'
                 WHEN now_number = was_number THEN 'No change' END AS movement
  FROM j
)
SELECT deal_id, movement,
  CAST(coalesce(movement = 'New' AND now_outcome = 'Open', false) AS INTEGER) AS new_open,
  CAST(CASE WHEN movement = 'Won' THEN coalesce(amount_usd, 0) ELSE 0 END AS DECIMAL(20,2)) AS won_usd
FROM m
