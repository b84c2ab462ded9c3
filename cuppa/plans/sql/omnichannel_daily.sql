SELECT date, 'online' AS channel, CAST(revenue AS DECIMAL(18,2)) AS amount, orders AS transactions FROM daily_sales_v
UNION ALL
SELECT date, 'in_store', CAST(amount AS DECIMAL(18,2)), payments FROM daily_payments_v
