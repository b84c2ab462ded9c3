SELECT line, CAST(amount AS DECIMAL(18,2)) AS amount,
       CASE WHEN line IN ('online', 'in_store', 'web_reported') AND total <> 0
            THEN CAST(amount * 100 AS DOUBLE) / CAST(total AS DOUBLE) END AS share_pct
FROM (
  WITH t AS (SELECT (SELECT coalesce(sum(total_price), 0) FROM order_totals) AS o,
                    (SELECT coalesce(sum(amount_money_amount), 0) FROM payment_amounts) AS p,
                    (SELECT coalesce(sum(total_revenue), 0) FROM web_source) AS w,
                    (SELECT coalesce(sum(cost), 0) FROM ads_campaign) AS a)
  SELECT 'online' AS line, o AS amount, o + p + w AS total FROM t
  UNION ALL SELECT 'in_store', p, o + p + w FROM t
  UNION ALL SELECT 'web_reported', w, o + p + w FROM t
  UNION ALL SELECT 'ad_spend', -a, o + p + w FROM t
  UNION ALL SELECT 'total', o + p + w, o + p + w FROM t)
