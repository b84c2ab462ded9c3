SELECT source, sessions, revenue, CAST(revenue > 0 AS INTEGER) AS conversion_flag FROM source_revenue_v
