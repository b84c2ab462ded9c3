SELECT * FROM web_campaign
