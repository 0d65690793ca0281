-- In-scope deal amounts prorated over product families by line totals, rounded half away from zero to cents.
WITH in_scope AS (
    SELECT deal_id, amount_usd FROM deals
    WHERE trim(record_type) IN ('Standard', 'Partner Registration')
      AND (trim(transaction_type) IS NULL OR trim(transaction_type) <> 'Renewals')
      AND trim(theater) IS NOT NULL AND trim(theater) <> 'Renewals'
      AND close_date BETWEEN DATE '2021-02-01' AND DATE '2024-02-04'
      AND amount_usd IS NOT NULL
),
counted AS (
    SELECT l.deal_id, p.family, l.total_price
    FROM deal_lines l JOIN products p ON l.product_id = p.product_id
    WHERE l.total_price IS NOT NULL
),
fam AS (SELECT deal_id, family, sum(total_price) AS ft FROM counted GROUP BY 1, 2),
tot AS (SELECT deal_id, sum(total_price) AS t FROM counted GROUP BY 1),
cents AS (
    SELECT d.deal_id, f.family,
           CAST(round(d.amount_usd * 100) AS HUGEINT) * CAST(round(f.ft * 100) AS HUGEINT) AS num,
           CAST(round(t.t * 100) AS HUGEINT) AS den
    FROM in_scope d JOIN tot t ON t.deal_id = d.deal_id JOIN fam f ON f.deal_id = d.deal_id
    WHERE t.t <> 0
)
SELECT deal_id, family,
       CAST(CAST(sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(20, 2)) AS family_usd
FROM cents
UNION ALL
SELECT d.deal_id, 'Unclassified' AS family, CAST(d.amount_usd AS DECIMAL(20, 2)) AS family_usd
FROM in_scope d LEFT JOIN tot t ON t.deal_id = d.deal_id
WHERE t.deal_id IS NULL OR t.t = 0
