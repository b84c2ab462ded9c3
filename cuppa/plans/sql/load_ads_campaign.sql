SELECT * FROM ads_campaign
