SELECT *, roas_ok AND cpa_ok AND cpc_ok AND ctr_ok AS all_ok FROM (
  SELECT campaign_name, roas, cpa, cpc, ctr, coalesce(roas >= 2.0, false) AS roas_ok, coalesce(cpa <= 5000, false) AS cpa_ok,
         coalesce(cpc <= 500, false) AS cpc_ok, coalesce(ctr >= 0.01, false) AS ctr_ok
  FROM (SELECT campaign_name,
               CASE WHEN cost <> 0 THEN CAST(conversion_value AS DOUBLE) / CAST(cost AS DOUBLE) END AS roas,
               CASE WHEN conversions <> 0 THEN CAST(cost AS DOUBLE) / CAST(conversions AS DOUBLE) END AS cpa,
               CASE WHEN clicks <> 0 THEN CAST(cost AS DOUBLE) / clicks END AS cpc,
               CASE WHEN impressions <> 0 THEN CAST(clicks AS DOUBLE) / impressions END AS ctr
        FROM campaign_summary_v))
