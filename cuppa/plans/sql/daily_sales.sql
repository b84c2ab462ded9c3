SELECT * FROM daily_sales_v
