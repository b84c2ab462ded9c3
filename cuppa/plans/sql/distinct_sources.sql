SELECT CAST(row_number() OVER (ORDER BY source COLLATE "binary") AS INTEGER) AS rank, source
FROM (SELECT DISTINCT source FROM web_source WHERE source IS NOT NULL AND source <> '(not set)')
