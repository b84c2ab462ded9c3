SELECT date, CAST(sum(cost) AS DECIMAL(18,2)) AS cost, CAST(sum(store_revenue) AS DECIMAL(18,2)) AS store_revenue,
       avg(roas) AS roas_mean
FROM rollup_v GROUP BY 1
