SELECT source, sessions, mean_duration, mean_bounce,
       coalesce(0.4 * sessions / nullif(max(sessions) OVER (), 0)
                + 0.4 * mean_duration / nullif(max(mean_duration) OVER (), 0)
                + 0.2 * (100 - mean_bounce) / nullif(100 - min(mean_bounce) OVER (), 0), 0) AS score
FROM (
  WITH src AS (SELECT date, source, sum(sessions) AS sessions FROM web_source GROUP BY ALL),
       pg AS (SELECT date, page_path, avg(average_session_duration) AS d, avg(bounce_rate) AS b FROM web_page GROUP BY ALL),
       sr AS (SELECT date, search_term FROM web_search GROUP BY ALL),
       merged AS (SELECT s.source, p.d, p.b FROM src s LEFT JOIN pg p ON s.date = p.date LEFT JOIN sr t ON s.date = t.date)
  SELECT s.source, CAST(s.sessions AS BIGINT) AS sessions, m.mean_duration, m.mean_bounce
  FROM (SELECT source, sum(sessions) AS sessions FROM web_source GROUP BY 1) s
  LEFT JOIN (SELECT source, avg(d) AS mean_duration, avg(b) AS mean_bounce FROM merged GROUP BY 1) m
    ON s.source IS NOT DISTINCT FROM m.source)
