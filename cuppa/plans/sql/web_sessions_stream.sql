SELECT date, source, CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue
FROM web_source GROUP BY 1, 2
