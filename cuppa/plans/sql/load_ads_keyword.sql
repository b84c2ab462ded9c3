SELECT * FROM ads_keyword
