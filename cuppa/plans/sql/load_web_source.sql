SELECT * FROM web_source
