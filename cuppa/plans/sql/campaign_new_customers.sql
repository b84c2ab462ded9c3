, placed AS (
    SELECT o.id, c.customer.id AS customer_id, row_number() OVER (PARTITION BY c.customer.id ORDER BY o.created_at, o.id) AS nth
    FROM order_totals o JOIN orders_cur c ON o.id = c.id WHERE c.customer.id IS NOT NULL AND o.business_date IS NOT NULL),
parts AS (
    SELECT date_trunc('month', a.date) AS month, a.campaign_name, nth = 1 AS is_first, nth > 1 AS is_repeat,
           coalesce(a.total_price, 0) AS price, 0 AS cost
    FROM attributed_v a JOIN placed p ON a.id = p.id
    UNION ALL
    SELECT date_trunc('month', date), campaign_name, false, false, 0, cost FROM ads_campaign)
SELECT CAST(month AS DATE) AS month, campaign_name, count_if(is_first) AS new_customers,
       CAST(sum(CASE WHEN is_first THEN price ELSE 0 END) AS DECIMAL(18,2)) AS new_revenue, count_if(is_repeat) AS repeat_orders,
       CAST(sum(CASE WHEN is_repeat THEN price ELSE 0 END) AS DECIMAL(18,2)) AS repeat_revenue,
       CAST(sum(cost) AS DECIMAL(18,2)) AS cost, CAST(sum(cost) AS DOUBLE) / nullif(count_if(is_first), 0) AS cost_per_new_customer
FROM parts GROUP BY 1, 2
