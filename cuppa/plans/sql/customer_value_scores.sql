, refunded AS (
    SELECT order_id, sum(coalesce(TRY_CAST(t.amount AS DECIMAL(18,2)), 0)) AS refunded
    FROM (SELECT order_id, unnest(transactions) AS t FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM shop_refunds) WHERE rn = 1)
    WHERE t.kind = 'refund' AND t.status = 'success' GROUP BY 1),
placed AS (
    SELECT o.id, o.created_at, o.business_date, c.customer.id AS customer_id, nullif(lower(trim(c.customer.email)), '') AS email,
           CASE WHEN c.financial_status = 'voided' THEN 0 ELSE coalesce(o.total_price, 0) - coalesce(r.refunded, 0) END AS net
    FROM order_totals o JOIN orders_cur c ON o.id = c.id LEFT JOIN refunded r ON o.id = r.order_id
    WHERE c.customer.id IS NOT NULL AND o.business_date IS NOT NULL),
customers AS (
    SELECT customer_id, first(email ORDER BY created_at DESC, id DESC) FILTER (email IS NOT NULL) AS email,
           max(business_date) AS last_order, count(*) AS orders, CAST(sum(net) AS DECIMAL(18,2)) AS revenue
    FROM placed GROUP BY 1)
SELECT customer_id, email, last_order, orders, revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS value
FROM customers
