SELECT * FROM (
  WITH src AS (SELECT date, source, sum(sessions) AS sessions FROM web_source GROUP BY ALL),
       pg AS (SELECT date, page_path, avg(bounce_rate) AS b FROM web_page GROUP BY ALL),
       sr AS (SELECT date, search_term FROM web_search GROUP BY ALL),
       merged AS (SELECT s.source, p.b FROM src s LEFT JOIN pg p ON s.date = p.date LEFT JOIN sr t ON s.date = t.date),
       mb AS (SELECT source, avg(b) AS mean_bounce FROM merged GROUP BY 1),
       per AS (SELECT source, CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(total_revenue) AS DECIMAL(18,2)) AS revenue,
                      CASE WHEN sum(sessions) > 0 THEN CAST(sum(total_revenue) AS DOUBLE) / sum(sessions) ELSE 0 END AS rps
               FROM web_source GROUP BY 1)
  SELECT CAST(row_number() OVER (ORDER BY per.rps DESC, per.source ASC NULLS LAST) AS INTEGER) AS rank, per.source,
         per.sessions, per.revenue, mb.mean_bounce, per.rps
  FROM per LEFT JOIN mb ON per.source IS NOT DISTINCT FROM mb.source)
WHERE rank <= 10
