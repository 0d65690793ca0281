-- Latest history version on or before as_of minus seven days (2023-12-08).
SELECT deal_id, version_id, created_at, stage, forecast_category, CAST(amount AS DECIMAL(20,2)) AS amount, close_date
FROM deal_history
WHERE created_at IS NOT NULL AND CAST(created_at AS DATE) <= DATE '2023-12-08'
QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY created_at DESC, version_id DESC) = 1
