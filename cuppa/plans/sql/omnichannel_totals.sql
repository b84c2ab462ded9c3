SELECT channel, CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue, CAST(coalesce(transactions, 0) AS BIGINT) AS transactions,
       CASE WHEN transactions > 0 THEN CAST(revenue AS DOUBLE) / transactions END AS revenue_per_transaction
FROM (
  WITH d AS (SELECT date, 'online' AS channel, revenue AS amount, orders AS tx FROM daily_sales_v
             UNION ALL SELECT date, 'in_store', amount, payments FROM daily_payments_v)
  SELECT channel, sum(amount) AS revenue, sum(tx) AS transactions FROM d GROUP BY 1
  UNION ALL SELECT 'total', sum(amount), sum(tx) FROM d)
