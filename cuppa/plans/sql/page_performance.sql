SELECT * FROM (
  SELECT section, CAST(row_number() OVER (PARTITION BY section ORDER BY score DESC, page_path) AS INTEGER) AS rank,
         page_path, sessions, mean_duration, mean_bounce, score
  FROM (SELECT section, page_path, CAST(sum(sessions) AS BIGINT) AS sessions, avg(average_session_duration) AS mean_duration,
               avg(bounce_rate) AS mean_bounce,
               0.4 * sum(sessions) + 0.4 * coalesce(avg(average_session_duration), 0)
                 + 0.2 * coalesce(100 - avg(bounce_rate), 0) AS score
        FROM (SELECT 'product' AS section, * FROM web_page WHERE contains(lower(page_path), 'product')
              UNION ALL SELECT 'blog', * FROM web_page WHERE contains(lower(page_path), 'blog'))
        GROUP BY section, page_path) t0 (section, page_path, sessions, mean_duration, mean_bounce, score))
WHERE rank <= 10
