, placed AS (
    SELECT c.customer.id AS customer_id, o.business_date, o.total_price FROM orders_cur c JOIN order_totals o ON c.id = o.id
    WHERE c.customer.id IS NOT NULL AND o.business_date IS NOT NULL),
cohorts AS (SELECT customer_id, date_trunc('month', min(business_date)) AS cohort_month FROM placed GROUP BY 1)
SELECT CAST(c.cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', c.cohort_month, p.business_date) AS INTEGER) AS months_since,
       count(DISTINCT p.customer_id) AS customers, count(*) AS orders,
       CAST(coalesce(sum(p.total_price), 0) AS DECIMAL(18,2)) AS revenue, any_value(s.cohort_size) AS cohort_size,
       count(DISTINCT p.customer_id) / CAST(any_value(s.cohort_size) AS DOUBLE) AS retention
FROM placed p JOIN cohorts c ON p.customer_id = c.customer_id
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1) s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2
