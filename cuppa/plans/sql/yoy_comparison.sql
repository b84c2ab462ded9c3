SELECT kpi, cur AS current, pri AS prior, CAST(cur - pri AS DECIMAL(18,2)) AS delta,
       CASE WHEN pri <> 0 THEN CAST((cur - pri) * 100 AS DOUBLE) / CAST(pri AS DOUBLE) END AS pct_change,
       CASE WHEN cur > pri THEN 'up' WHEN cur < pri THEN 'down' ELSE 'flat' END AS direction
FROM (
  WITH b AS (SELECT max(business_date) AS e FROM order_totals),
  r AS (SELECT e - 29 AS cs, e AS ce, CAST(e - 29 - INTERVAL 12 MONTH AS DATE) AS ps, CAST(e - INTERVAL 12 MONTH AS DATE) AS pe FROM b),
  k AS (
    SELECT
      (SELECT coalesce(sum(total_price), 0) FROM order_totals, r WHERE business_date BETWEEN cs AND ce) AS on_c,
      (SELECT coalesce(sum(total_price), 0) FROM order_totals, r WHERE business_date BETWEEN ps AND pe) AS on_p,
      (SELECT coalesce(sum(amount_money_amount), 0) FROM payment_amounts, r WHERE business_date BETWEEN cs AND ce) AS in_c,
      (SELECT coalesce(sum(amount_money_amount), 0) FROM payment_amounts, r WHERE business_date BETWEEN ps AND pe) AS in_p,
      (SELECT coalesce(sum(sessions), 0) FROM web_source, r WHERE date BETWEEN cs AND ce) AS s_c,
      (SELECT coalesce(sum(sessions), 0) FROM web_source, r WHERE date BETWEEN ps AND pe) AS s_p,
      (SELECT count(*) FROM order_totals, r WHERE business_date BETWEEN cs AND ce) AS n_c,
      (SELECT count(*) FROM order_totals, r WHERE business_date BETWEEN ps AND pe) AS n_p)
  SELECT 'online_revenue' AS kpi, CAST(on_c AS DECIMAL(18,2)) AS cur, CAST(on_p AS DECIMAL(18,2)) AS pri FROM k
  UNION ALL SELECT 'instore_revenue', CAST(in_c AS DECIMAL(18,2)), CAST(in_p AS DECIMAL(18,2)) FROM k
  UNION ALL SELECT 'total_revenue', CAST(on_c + in_c AS DECIMAL(18,2)), CAST(on_p + in_p AS DECIMAL(18,2)) FROM k
  UNION ALL SELECT 'sessions', CAST(s_c AS DECIMAL(18,2)), CAST(s_p AS DECIMAL(18,2)) FROM k
  UNION ALL SELECT 'order_count', CAST(n_c AS DECIMAL(18,2)), CAST(n_p AS DECIMAL(18,2)) FROM k)
