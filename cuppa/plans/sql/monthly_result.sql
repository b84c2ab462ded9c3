, refunded AS (
    SELECT order_id, sum(coalesce(TRY_CAST(t.amount AS DECIMAL(18,2)), 0)) AS refunded
    FROM (SELECT order_id, unnest(transactions) AS t FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM shop_refunds) WHERE rn = 1)
    WHERE t.kind = 'refund' AND t.status = 'success' GROUP BY 1),
parts AS (
    SELECT date_trunc('month', o.business_date) AS month,
           CASE WHEN c.financial_status = 'voided' THEN 0 ELSE coalesce(o.total_price, 0) - coalesce(r.refunded, 0) END AS online,
           0 AS store, 0 AS fees, 0 AS ads
    FROM order_totals o JOIN orders_cur c ON o.id = c.id LEFT JOIN refunded r ON o.id = r.order_id
    UNION ALL
    SELECT date_trunc('month', CAST(timezone('Asia/Tokyo', TRY_CAST(created_at AS TIMESTAMPTZ)) AS DATE)), 0,
           coalesce(amount_money.amount, 0) - coalesce(refunded_money.amount, 0), coalesce(processing_fee.amount, 0), 0
    FROM payments_cur WHERE status = 'COMPLETED'
    UNION ALL
    SELECT date_trunc('month', date), 0, 0, 0, cost FROM ads_campaign)
SELECT CAST(month AS DATE) AS month, CAST(sum(online) AS DECIMAL(18,2)) AS online_net,
       CAST(sum(store) AS DECIMAL(18,2)) AS in_store_net, CAST(sum(fees) AS DECIMAL(18,2)) AS card_fees,
       CAST(sum(ads) AS DECIMAL(18,2)) AS ad_cost,
       CAST(sum(online) + sum(store) - sum(fees) - sum(ads) AS DECIMAL(18,2)) AS result
FROM parts WHERE month IS NOT NULL GROUP BY 1
