-- Size band of every deal by whole-deal USD amount.
SELECT deal_id, amount_usd,
  CASE WHEN amount_usd IS NULL THEN NULL WHEN amount_usd < 0 THEN 'Debook' WHEN amount_usd = 0 THEN 'Zero'
       WHEN amount_usd <= 250000 THEN '<=250K' WHEN amount_usd <= 1000000 THEN '<=1M' ELSE '>1M' END AS size_band
FROM deals
