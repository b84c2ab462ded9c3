SELECT trim(campaign_name) AS campaign_name, CAST(sum(CAST(cost_micros AS DECIMAL(38,0))) / 1000000 AS DECIMAL(18,6)) AS spend,
       CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(impressions) AS BIGINT) AS impressions,
       CASE WHEN sum(impressions) <> 0 THEN 100.0 * sum(clicks) / sum(impressions) END AS ctr_percent
FROM ads_campaign GROUP BY 1
