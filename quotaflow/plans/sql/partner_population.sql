-- Partners and partner contacts of the channel reports.
WITH scoped AS (
  SELECT deal_id, partner_id FROM deals
  WHERE trim(record_type) IN ('Standard', 'Partner Registration')
    AND (trim(transaction_type) IS NULL OR trim(transaction_type) <> 'Renewals')
    AND trim(theater) IS NOT NULL AND trim(theater) <> 'Renewals'
    AND close_date BETWEEN DATE '2021-02-01' AND DATE '2024-02-04'
), channel AS (
  SELECT account_id FROM accounts WHERE lower(trim(account_type)) IN ('reseller', 'distributor')
), held AS (
  SELECT DISTINCT contact_id FROM (SELECT contact_id, unnest(deal_ids) AS deal_id FROM contacts) WHERE deal_id IN (SELECT deal_id FROM scoped)
)
SELECT DISTINCT 'Partner' AS kind, account_id AS id, account_id IN (SELECT partner_id FROM scoped WHERE partner_id IS NOT NULL) AS on_deal
FROM accounts
WHERE account_id IN (SELECT account_id FROM channel) OR account_id IN (SELECT partner_id FROM scoped WHERE partner_id IS NOT NULL)
UNION
SELECT 'Contact', contact_id, contact_id IN (SELECT contact_id FROM held)
FROM contacts
WHERE (coalesce(lower(trim(role_type)), '') = 'partner se' AND account_id IN (SELECT account_id FROM channel))
   OR lower(trim(in_program)) = 'yes' OR contact_id IN (SELECT contact_id FROM held)
