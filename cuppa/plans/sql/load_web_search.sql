SELECT * FROM web_search
