SELECT campaign_name, clicks, conversions, CASE WHEN clicks <> 0 THEN CAST(conversions AS DOUBLE) / clicks END AS cvr
FROM campaign_summary_v
