SELECT date, campaign_id, campaign_name, alert, cost, roas, cpc, cpa, ctr FROM (
  SELECT *, 'low_performance' AS alert FROM ads_campaign WHERE roas < 1.5 AND cost > 10000
  UNION ALL SELECT *, 'high_cost' FROM ads_campaign WHERE (clicks > 0 AND cpc > 1000) OR (conversions > 0 AND cpa > 10000)
  UNION ALL SELECT *, 'low_engagement' FROM ads_campaign WHERE impressions > 0 AND ctr < 0.005)
