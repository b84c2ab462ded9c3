SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY sessions DESC, source) AS INTEGER) AS rank, source, sessions,
         CASE WHEN sum(sessions) OVER () <> 0 THEN sessions * 100.0 / sum(sessions) OVER () END AS share_pct
  FROM source_revenue_v) WHERE rank <= 5
