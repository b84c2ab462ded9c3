SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY rps DESC, source) AS INTEGER) AS rank, source, sessions, revenue, rps
               FROM source_revenue_v WHERE sessions >= 2 AND rps IS NOT NULL) WHERE rank <= 3
