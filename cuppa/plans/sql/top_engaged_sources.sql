SELECT * FROM (SELECT 'sessions' AS list, CAST(row_number() OVER (ORDER BY sessions DESC, source) AS INTEGER) AS rank,
                      source, CAST(sessions AS DOUBLE) AS value FROM engagement_v) WHERE rank <= 3
UNION ALL
SELECT * FROM (SELECT 'score' AS list, CAST(row_number() OVER (ORDER BY score DESC, source) AS INTEGER) AS rank,
                      source, score AS value FROM engagement_v) WHERE rank <= 3
