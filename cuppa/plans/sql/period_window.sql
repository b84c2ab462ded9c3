SELECT s AS start_date, e AS end_date, CAST(e - s + 1 AS INTEGER) AS days,
       CAST(s - INTERVAL 12 MONTH AS DATE) AS prior_start, CAST(e - INTERVAL 12 MONTH AS DATE) AS prior_end,
       CASE WHEN e - s + 1 = 30 THEN 'monthly' WHEN e - s + 1 = 7 THEN 'weekly' ELSE 'custom' END AS label
FROM (SELECT min(date) AS s, max(date) AS e, count(*) AS n FROM web_source WHERE date IS NOT NULL) WHERE n > 0
