SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY roas DESC, keyword) AS INTEGER) AS rank, *
  FROM (SELECT *, CASE WHEN clicks <> 0 THEN CAST(cost AS DOUBLE) / clicks END AS cpc,
               CASE WHEN impressions <> 0 THEN CAST(clicks AS DOUBLE) / impressions END AS ctr,
               CASE WHEN cost <> 0 THEN CAST(conversion_value AS DOUBLE) / CAST(cost AS DOUBLE) END AS roas
        FROM (SELECT keyword, CAST(sum(cost) AS DECIMAL(18,2)) AS cost, CAST(sum(clicks) AS BIGINT) AS clicks,
                     CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(conversions) AS DECIMAL(18,4)) AS conversions,
                     CAST(sum(conversion_value) AS DECIMAL(18,2)) AS conversion_value
              FROM ads_keyword GROUP BY 1))
  WHERE roas > 2.0)
WHERE rank <= 10
