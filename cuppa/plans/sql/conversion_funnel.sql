SELECT source, sessions, revenue, rps, CAST(revenue > 0 AS INTEGER) AS conversion_flag,
       coalesce(rps * CAST(revenue > 0 AS INTEGER), 0) AS efficiency_score,
       CASE WHEN sessions >= 3 AND rps < 1000 THEN 'awareness'
            WHEN sessions >= 2 AND rps >= 1000 AND rps < 3000 THEN 'consideration'
            WHEN rps >= 3000 THEN 'purchase' END AS stage
FROM source_revenue_v
