SELECT date, campaign_id, ad_group_id, keyword, match_type, clicks, cost, conversions, conversion_value, roas FROM ads_keyword
