SELECT * FROM ads_ad_group
