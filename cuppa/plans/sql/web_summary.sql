SELECT source, CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(total_revenue) AS DECIMAL(18,2)) AS revenue,
       avg(CAST(sessions AS DOUBLE)) AS mean_sessions, avg(CAST(total_revenue AS DOUBLE)) AS mean_revenue,
       CAST(NULL AS DOUBLE) AS mean_duration, CAST(NULL AS DOUBLE) AS mean_bounce
FROM web_source GROUP BY source
UNION ALL
SELECT NULL, CAST(sum(sessions) AS BIGINT), CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(18,2)),
       avg(CAST(sessions AS DOUBLE)), avg(CAST(total_revenue AS DOUBLE)),
       (SELECT avg(average_session_duration) FROM web_page), (SELECT avg(bounce_rate) FROM web_page)
FROM web_source
