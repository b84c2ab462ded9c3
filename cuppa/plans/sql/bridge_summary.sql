SELECT campaign_name, CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(purchases) AS BIGINT) AS purchases,
       CAST(sum(bridge_revenue) AS DECIMAL(18,2)) AS bridge_revenue
FROM web_campaign GROUP BY 1
