SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY sessions DESC, page_path) AS INTEGER) AS rank, page_path, sessions
  FROM (SELECT page_path, CAST(sum(sessions) AS BIGINT) AS sessions FROM web_page GROUP BY 1))
WHERE rank <= 5
