SELECT level, date_text, campaign_id, ad_group_id, keyword, impressions_text, clicks_text, cost_micros_text, fetched_at, reason
FROM ads_flat WHERE reason IS NOT NULL
