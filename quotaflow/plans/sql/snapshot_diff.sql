-- Changes of each deal against last week's snapshot.
WITH snap AS (
  SELECT deal_id, stage, forecast_category, close_date, amount FROM deal_history
  WHERE created_at IS NOT NULL AND CAST(created_at AS DATE) <= DATE '2023-12-08'
  QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY created_at DESC, version_id DESC) = 1
), j AS (
  SELECT d.deal_id, s.deal_id IS NOT NULL AS has,
    coalesce(s.deal_id IS NULL OR trim(d.stage) <> trim(s.stage), true) AS stage_changed,
    coalesce(s.deal_id IS NULL OR trim(d.forecast_category) <> trim(s.forecast_category), true) AS forecast_changed,
    coalesce(s.deal_id IS NULL OR d.close_date <> s.close_date, true) AS close_changed,
    s.deal_id IS NULL OR d.amount IS DISTINCT FROM s.amount AS amount_changed
  FROM deals d LEFT JOIN snap s ON d.deal_id = s.deal_id
)
SELECT deal_id, stage_changed, forecast_changed, close_changed, amount_changed,
  CASE WHEN NOT has THEN 'New' WHEN stage_changed OR close_changed OR amount_changed THEN 'Updated' ELSE 'No Change' END AS change_status
FROM j
