SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY revenue DESC, date) AS INTEGER) AS rank, date, revenue, orders
               FROM daily_sales_v) WHERE rank <= 5
