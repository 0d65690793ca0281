-- Accounts and deals per ultimate parent account.
WITH a AS (
  SELECT account_id, name, CASE WHEN trim(parent_key) <> '' THEN parent_key ELSE substr(account_id, 1, 15) END AS family_key FROM accounts
), d AS (
  SELECT coalesce(a.family_key, substr(d.account_id, 1, 15)) AS family_key, d.amount_usd, lower(trim(d.stage)) AS stage
  FROM deals d LEFT JOIN a USING (account_id)
), per_deal AS (
  SELECT family_key, amount_usd,
         regexp_matches(stage, '(closed/won|credit)$') AS won,
         regexp_matches(substr(stage, 7, 1), '^[0-7]$')
           AND NOT regexp_matches(stage, '(closed/won|credit|closed/lost|disqualified|no decision|low capacity)$') AS opened
  FROM d
), sums AS (
  SELECT family_key, count(*) AS deal_count, sum(amount_usd) FILTER (won) AS won_usd, sum(amount_usd) FILTER (opened) AS open_usd
  FROM per_deal GROUP BY family_key
), sizes AS (SELECT family_key, count(*) AS account_count FROM a GROUP BY family_key)
SELECT family_key, (SELECT arg_min(name, account_id) FROM accounts WHERE substr(account_id, 1, 15) = family_key) AS family_name,
  coalesce(account_count, 0) AS account_count, coalesce(deal_count, 0) AS deal_count,
  CAST(coalesce(won_usd, 0) AS DECIMAL(20,2)) AS won_usd, CAST(coalesce(open_usd, 0) AS DECIMAL(20,2)) AS open_usd
FROM sizes FULL JOIN sums USING (family_key)
