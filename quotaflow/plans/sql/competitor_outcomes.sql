-- Won and lost deals per competitor label.
WITH d AS (
  SELECT nullif(trim(competitor), '') AS typed, amount_usd,
         CASE WHEN lower(trim(stage)) LIKE '%closed/won' OR lower(trim(stage)) LIKE '%credit' THEN 'Won'
              WHEN lower(trim(stage)) LIKE '%closed/lost' OR lower(trim(stage)) LIKE '%disqualified'
                OR lower(trim(stage)) LIKE '%no decision' OR lower(trim(stage)) LIKE '%low capacity' THEN 'Lost'
              WHEN regexp_matches(substr(trim(stage), 7, 1), '^[0-7]$') THEN 'Open' END AS outcome
  FROM deals
), l AS (
  SELECT CASE WHEN typed ILIKE 'rival%' THEN 'Rival Data' WHEN typed ILIKE 'blocky%' THEN 'Blocky Systems'
              WHEN typed ILIKE 'nimble%' THEN 'NimbleStack' WHEN typed ILIKE 'legacy%' THEN 'Legacy' ELSE typed END AS competitor,
         amount_usd, outcome
  FROM d
), g AS (
  SELECT competitor, count(*) FILTER (outcome = 'Won') AS won_count, count(*) FILTER (outcome = 'Lost') AS lost_count,
         CAST(coalesce(sum(amount_usd) FILTER (outcome = 'Won'), 0) AS DECIMAL(20,2)) AS won_usd,
         CAST(coalesce(sum(amount_usd) FILTER (outcome = 'Lost'), 0) AS DECIMAL(20,2)) AS lost_usd
  FROM l GROUP BY 1
)
-- Whole hundredths with the half added first, so that nothing rounds twice.
SELECT *, CAST(CASE WHEN won_count + lost_count > 0
  THEN ((20000 * won_count + won_count + lost_count) // (2 * (won_count + lost_count))) * 0.01 END AS DECIMAL(5,2)) AS win_rate
FROM g
