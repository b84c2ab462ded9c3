, series AS (
    SELECT 'online_revenue' AS metric, date, CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS value FROM daily_sales_v
    UNION ALL SELECT 'in_store_amount', date, coalesce(amount, 0) FROM daily_payments_v
    UNION ALL SELECT 'sessions', date, sum(sessions) FROM web_source WHERE date IS NOT NULL GROUP BY 2
    UNION ALL SELECT 'ad_cost', date, sum(cost) FROM ads_campaign GROUP BY 2),
days AS (
    SELECT g.metric, g.date, CAST(coalesce(s.value, 0) AS DECIMAL(18,2)) AS value
    FROM (SELECT metric, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
          FROM series GROUP BY 1) g LEFT JOIN series s ON g.metric = s.metric AND g.date = s.date),
expected AS (
    SELECT d.metric, d.date, any_value(d.value) AS value, CAST(median(CAST(p.value AS DOUBLE)) AS DECIMAL(20,4)) AS expected
    FROM days d JOIN days p ON p.metric = d.metric AND date_diff('day', p.date, d.date) IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY 1, 2 HAVING count(*) = 8),
spread AS (
    SELECT e.metric, e.date, CAST(median(CAST(abs(p.value - e.expected) AS DOUBLE)) AS DECIMAL(20,4)) AS spread
    FROM expected e JOIN days p ON p.metric = e.metric AND date_diff('day', p.date, e.date) IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY 1, 2)
SELECT e.metric, e.date, e.value, e.expected, s.spread, CASE WHEN e.value > e.expected THEN 'high' ELSE 'low' END AS direction
FROM expected e JOIN spread s ON e.metric = s.metric AND e.date = s.date WHERE abs(e.value - e.expected) > 8 * s.spread
