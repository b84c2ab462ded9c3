SELECT *, CASE WHEN clicks <> 0 THEN CAST(cost AS DOUBLE) / clicks END AS cpc,
       CASE WHEN impressions <> 0 THEN CAST(clicks AS DOUBLE) / impressions END AS ctr,
       CASE WHEN cost <> 0 THEN CAST(conversion_value AS DOUBLE) / CAST(cost AS DOUBLE) END AS roas
FROM campaign_summary_v
