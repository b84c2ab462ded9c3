SELECT level, rule, CAST(violations AS BIGINT) AS violations, rows FROM (
  SELECT level, count(*) AS rows,
         count(*) FILTER (WHERE coalesce(TRY_CAST(metrics.impressions AS BIGINT) < 0, false)
                             OR coalesce(TRY_CAST(metrics.clicks AS BIGINT) < 0, false)
                             OR coalesce(TRY_CAST(metrics.cost_micros AS BIGINT) < 0, false)
                             OR coalesce(metrics.conversions < 0, false)
                             OR coalesce(metrics.conversions_value < 0, false)) AS negative_measure,
         count(*) FILTER (WHERE metrics.ctr IS NOT NULL AND (metrics.ctr < 0 OR metrics.ctr > 1)) AS ctr_out_of_range,
         count(*) FILTER (WHERE try_strptime(segments.date, '%Y-%m-%d') IS NULL) AS date_out_of_range
  FROM ad_report_rows GROUP BY level)
UNPIVOT (violations FOR rule IN (negative_measure, ctr_out_of_range, date_out_of_range))
