-- The ten largest advanced deals of each SE owner and fiscal quarter, ties kept.
WITH d AS (
  SELECT deal_id, se_owner_id, close_date, amount_usd, try_cast(substr(trim(stage), 7, 1) AS INTEGER) AS n,
         try_cast(substr(trim(stage_before_close), 7, 1) AS INTEGER) AS before_n,
         CASE WHEN lower(trim(stage)) LIKE '%closed/won' OR lower(trim(stage)) LIKE '%credit' THEN 'Won'
              WHEN lower(trim(stage)) LIKE '%closed/lost' OR lower(trim(stage)) LIKE '%disqualified'
                OR lower(trim(stage)) LIKE '%no decision' OR lower(trim(stage)) LIKE '%low capacity' THEN 'Lost'
              WHEN regexp_matches(substr(trim(stage), 7, 1), '^[0-7]$') THEN 'Open' END AS outcome
  FROM deals
  WHERE trim(record_type) IN ('Standard', 'Partner Registration') AND trim(se_owner_id) <> '' AND amount_usd IS NOT NULL
), r AS (
  SELECT deal_id, se_owner_id, fiscal_year, fiscal_quarter, amount_usd,
         rank() OVER (PARTITION BY se_owner_id, fiscal_year, fiscal_quarter ORDER BY amount_usd DESC) AS size_rank
  FROM d JOIN fiscal_calendar c ON d.close_date = c.date
  WHERE (outcome = 'Open' AND n BETWEEN 3 AND 7) OR (outcome IN ('Won', 'Lost') AND before_n >= 3)
)
SELECT deal_id, se_owner_id, fiscal_year, fiscal_quarter, amount_usd, CAST(size_rank AS INTEGER) AS size_rank FROM r WHERE size_rank <= 10
