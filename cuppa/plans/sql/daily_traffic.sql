SELECT date, CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(total_revenue) AS DECIMAL(18,2)) AS revenue
FROM web_source
WHERE date IS NOT NULL AND source IN (
  SELECT source FROM (SELECT DISTINCT source FROM web_source WHERE source IS NOT NULL AND source <> '(not set)')
  ORDER BY source LIMIT 5)
GROUP BY 1
