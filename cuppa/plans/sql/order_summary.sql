SELECT count(*) AS order_count, CAST(coalesce(sum(total_price), 0) AS DECIMAL(18,2)) AS revenue_sum,
       CAST(sum(total_price) AS DOUBLE) / nullif(count(*), 0) AS revenue_mean,
       min(business_date) AS first_date, max(business_date) AS last_date
FROM order_totals
