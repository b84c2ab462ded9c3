SELECT coalesce(s.date, w.date) AS date, CAST(coalesce(s.revenue, 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(s.orders, 0) AS BIGINT) AS orders, CAST(coalesce(w.sessions, 0) AS BIGINT) AS sessions,
       CAST(coalesce(w.web_revenue, 0) AS DECIMAL(18,2)) AS web_revenue
FROM daily_sales_v s
FULL OUTER JOIN (SELECT date, sum(sessions) AS sessions, sum(total_revenue) AS web_revenue
                 FROM web_source WHERE date IS NOT NULL GROUP BY 1) w ON s.date = w.date
