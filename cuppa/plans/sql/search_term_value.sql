SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY rps DESC, search_term) AS INTEGER) AS rank, search_term, sessions, revenue, rps
  FROM (SELECT search_term, CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(total_revenue) AS DECIMAL(18,2)) AS revenue,
               CASE WHEN sum(sessions) > 0 THEN CAST(sum(total_revenue) AS DOUBLE) / sum(sessions) ELSE 0 END AS rps
        FROM web_search WHERE search_term IS NOT NULL AND search_term <> '(not set)' GROUP BY 1))
WHERE rank <= 15
