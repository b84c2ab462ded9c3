SELECT d.date, CAST(coalesce(s.revenue, 0) AS DECIMAL(18,2)) AS online, CAST(coalesce(p.amount, 0) AS DECIMAL(18,2)) AS in_store,
       CAST(coalesce(w.rev, 0) AS DECIMAL(18,2)) AS web_reported,
       CAST(coalesce(s.revenue, 0) + coalesce(p.amount, 0) AS DECIMAL(18,2)) AS sales_total,
       CAST(coalesce(s.revenue, 0) + coalesce(p.amount, 0) + coalesce(w.rev, 0) AS DECIMAL(18,2)) AS total_with_web
FROM (SELECT date FROM daily_sales_v UNION SELECT date FROM daily_payments_v
      UNION SELECT date FROM web_source WHERE date IS NOT NULL) d
LEFT JOIN daily_sales_v s ON s.date = d.date
LEFT JOIN daily_payments_v p ON p.date = d.date
LEFT JOIN (SELECT date, sum(total_revenue) AS rev FROM web_source GROUP BY 1) w ON w.date = d.date
