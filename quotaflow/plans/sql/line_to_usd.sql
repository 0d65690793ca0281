-- Deal lines converted to USD at the header's implied rate.
-- Computed in integer cents (exact), rounding half away from zero.
WITH j AS (
  SELECT l.line_id, l.deal_id, d.amount,
         CAST(l.total_price * 100 AS HUGEINT) * CAST(d.amount_usd * 100 AS HUGEINT) AS n,
         CAST(d.amount * 100 AS HUGEINT) AS den
  FROM deal_lines l JOIN deals d ON l.deal_id = d.deal_id
)
SELECT line_id, deal_id,
  CAST(CASE WHEN amount = 0 THEN 0
            ELSE CAST(sign(n) * sign(den) * ((2 * abs(n) + abs(den)) // (2 * abs(den))) AS DECIMAL(38,0)) * 0.01 END
       AS DECIMAL(20,2)) AS line_usd
FROM j
