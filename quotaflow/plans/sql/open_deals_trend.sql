-- Open deals and their USD value per forecast category at 52 week ends, from each deal's latest version by then.
WITH weeks AS (
  SELECT CAST(DATE '2023-12-15' - INTERVAL (7 * i) DAY AS DATE) AS week_end FROM range(52) t(i)
), latest AS (
  SELECT w.week_end, h.deal_id,
         arg_max(struct_pack(stage := h.stage, category := h.forecast_category, amount := h.amount),
                 struct_pack(created := h.created_at, version := h.version_id)) AS v
  FROM weeks w JOIN deal_history h ON CAST(h.created_at AS DATE) <= w.week_end
  GROUP BY w.week_end, h.deal_id
), opened AS (
  SELECT week_end, deal_id, nullif(trim(v.category), '') AS forecast_category, v.amount AS amount, lower(trim(v.stage)) AS stage
  FROM latest
), valued AS (
  SELECT o.*, CAST(o.amount * 100 AS HUGEINT) * CAST(d.amount_usd * 100 AS HUGEINT) AS n, CAST(d.amount * 100 AS HUGEINT) AS den
  FROM opened o LEFT JOIN deals d USING (deal_id)
  WHERE regexp_matches(substr(o.stage, 7, 1), '^[0-7]$')
    AND NOT regexp_matches(o.stage, '(closed/won|credit|closed/lost|disqualified|no decision|low capacity)$')
)
SELECT week_end, forecast_category, count(*) AS deal_count,
  CAST(coalesce(sum(CASE WHEN den <> 0 THEN CAST(sign(n) * sign(den) * ((2 * abs(n) + abs(den)) // (2 * abs(den))) AS DECIMAL(38,0)) END), 0) * 0.01
       AS DECIMAL(20,2)) AS amount_usd
FROM valued GROUP BY week_end, forecast_category
