SELECT * FROM source_revenue_v
