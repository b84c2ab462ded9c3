SELECT * FROM store_sales_v
