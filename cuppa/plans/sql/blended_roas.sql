SELECT c AS total_cost, r AS total_store_revenue,
       CASE WHEN c > 0 THEN round_even(CAST(r AS DOUBLE) / CAST(c AS DOUBLE) * 100, 0) / 100 ELSE 0 END AS blended_roas
FROM (SELECT CAST(coalesce(sum(cost), 0) AS DECIMAL(18,2)) AS c, CAST(coalesce(sum(store_revenue), 0) AS DECIMAL(18,2)) AS r
      FROM rollup_v)
