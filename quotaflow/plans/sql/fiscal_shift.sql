-- Calendar month of the close date shifted forward eleven months.
SELECT deal_id, CAST(date_trunc('month', close_date) + INTERVAL 11 MONTH AS DATE) AS shifted_month FROM deals
