SELECT kind, rank, item, score, priority FROM (
  WITH pages AS (
    SELECT * FROM (
      SELECT CAST(row_number() OVER (ORDER BY score DESC, page_path) AS INTEGER) AS rank, page_path, score
      FROM (SELECT page_path, 0.4 * sum(sessions) + 0.4 * coalesce(avg(average_session_duration), 0)
                              + 0.2 * coalesce(100 - avg(bounce_rate), 0) AS score
            FROM web_page WHERE contains(lower(page_path), 'product') GROUP BY 1))
    WHERE rank <= 10),
  n AS (SELECT max(rank) AS n FROM pages)
  SELECT 'strong' AS kind, rank, page_path AS item, score,
         CASE WHEN score < 50 THEN 'high' WHEN score < 70 THEN 'medium' END AS priority FROM pages WHERE rank <= 3
  UNION ALL
  SELECT 'needs_work', rank, page_path, score, CASE WHEN score < 50 THEN 'high' WHEN score < 70 THEN 'medium' END
  FROM pages, n WHERE rank > n.n - 3
  UNION ALL
  SELECT 'search_opportunity', rank, search_term, rps, NULL FROM (
    SELECT CAST(row_number() OVER (ORDER BY rps DESC, search_term) AS INTEGER) AS rank, search_term, rps
    FROM (SELECT search_term, CASE WHEN sum(sessions) > 0 THEN CAST(sum(total_revenue) AS DOUBLE) / sum(sessions) ELSE 0 END AS rps
          FROM web_search WHERE search_term IS NOT NULL AND search_term <> '(not set)' GROUP BY 1))
  WHERE rank <= 5)
