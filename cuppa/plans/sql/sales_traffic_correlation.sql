SELECT days, r AS correlation,
       CASE WHEN r IS NULL THEN 'undefined' WHEN r > 0.7 THEN 'strong' WHEN r > 0.3 THEN 'moderate'
            WHEN r > -0.3 THEN 'weak' ELSE 'negative' END AS label
FROM (
  SELECT count(*) AS days,
         CASE WHEN stddev_samp(rev) > 0 AND stddev_samp(ses) > 0
              THEN covar_samp(rev, ses) / (stddev_samp(rev) * stddev_samp(ses)) END AS r
  FROM (SELECT CAST(coalesce(s.revenue, 0) AS DOUBLE) AS rev, CAST(coalesce(w.sessions, 0) AS DOUBLE) AS ses
        FROM daily_sales_v s
        FULL OUTER JOIN (SELECT date, sum(sessions) AS sessions FROM web_source WHERE date IS NOT NULL GROUP BY 1) w
          ON s.date = w.date))
