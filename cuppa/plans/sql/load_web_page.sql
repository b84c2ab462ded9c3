SELECT * FROM web_page
