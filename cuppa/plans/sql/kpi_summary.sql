SELECT o.rev AS online_revenue, p.rev AS instore_revenue, CAST(o.rev + p.rev AS DECIMAL(18,2)) AS total_revenue,
       w.s AS sessions, CASE WHEN w.s > 0 THEN CAST(o.rev AS DOUBLE) / w.s ELSE 0 END AS revenue_per_session,
       o.n AS order_count
FROM (SELECT CAST(coalesce(sum(total_price), 0) AS DECIMAL(18,2)) AS rev, count(*) AS n FROM order_totals) o,
     (SELECT CAST(coalesce(sum(amount_money_amount), 0) AS DECIMAL(18,2)) AS rev FROM payment_amounts) p,
     (SELECT CAST(coalesce(sum(sessions), 0) AS BIGINT) AS s FROM web_source) w
