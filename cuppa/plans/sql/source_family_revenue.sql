SELECT f.family, CAST(sum(s.revenue) AS DECIMAL(18,2)) AS revenue, CAST(sum(s.sessions) AS BIGINT) AS sessions, count(*) AS sources
FROM source_revenue_v s JOIN (VALUES ('direct'), ('instagram'), ('google')) f(family)
  ON contains(lower(s.source), f.family)
GROUP BY 1
