SELECT channel, CAST(round_even(sum(amount), 0) AS DECIMAL(18,0)) AS total,
       round_even(avg(CAST(amount AS DOUBLE)), 0) AS daily_mean, count(*) AS days
FROM (SELECT 'online' AS channel, revenue AS amount FROM daily_sales_v
      UNION ALL SELECT 'in_store', amount FROM daily_payments_v)
GROUP BY 1
