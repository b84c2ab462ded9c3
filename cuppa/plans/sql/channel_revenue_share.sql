SELECT channel, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CASE WHEN total <> 0 THEN CAST(revenue * 100 AS DOUBLE) / CAST(total AS DOUBLE) END AS share_pct
FROM (
  WITH t AS (SELECT (SELECT coalesce(sum(total_price), 0) FROM order_totals) AS o,
                    (SELECT coalesce(sum(amount_money_amount), 0) FROM payment_amounts) AS p)
  SELECT 'online' AS channel, o AS revenue, o + p AS total FROM t
  UNION ALL SELECT 'in_store', p, o + p FROM t)
