SELECT report, date, campaign_id, trim(campaign_name) AS campaign_name, ad_group_id, trim(ad_group_name) AS ad_group_name,
       segment, impressions, clicks,
       round_even(CASE WHEN impressions > 0 THEN clicks / impressions ELSE 0 END * 10000, 0) / 10000 AS ctr,
       cost_micros, CAST(round_even(CAST(cost_micros AS DECIMAL(38, 6)) / 1000000, 2) AS DECIMAL(18,2)) AS cost,
       average_cpc / 1e6 AS avg_cpc, CAST(round_even(conv * 10000, 0) / 10000 AS DECIMAL(18,4)) AS conversions,
       CAST(round_even(val * 100, 0) / 100 AS DECIMAL(18,2)) AS conversion_value,
       round_even(CASE WHEN clicks > 0 THEN cost_micros / 1e6 / clicks ELSE 0 END * 100, 0) / 100 AS cpc,
       round_even(CASE WHEN conv > 0 THEN cost_micros / 1e6 / conv ELSE 0 END * 100, 0) / 100 AS cpa,
       round_even(CASE WHEN cost_micros > 0 THEN val / (cost_micros / 1e6) ELSE 0 END * 100, 0) / 100 AS roas
FROM (SELECT *, greatest(coalesce(TRY_CAST(metrics.impressions AS BIGINT), 0), 0) AS impressions,
             greatest(coalesce(TRY_CAST(metrics.clicks AS BIGINT), 0), 0) AS clicks,
             greatest(coalesce(TRY_CAST(metrics.cost_micros AS BIGINT), 0), 0) AS cost_micros,
             metrics.average_cpc AS average_cpc, greatest(coalesce(metrics.conversions, 0), 0) AS conv,
             greatest(coalesce(metrics.conversions_value, 0), 0) AS val,
             row_number() OVER (PARTITION BY report, date, campaign_id, ad_group_id, segment
                                ORDER BY fetched_at DESC, id DESC) AS rn
      FROM (SELECT id, report, fetched_at, metrics, CAST(try_strptime(segments.date, '%Y-%m-%d') AS DATE) AS date,
                   campaign.id AS campaign_id, campaign.name AS campaign_name,
                   CASE WHEN report = 'search_term' THEN ad_group.id END AS ad_group_id,
                   CASE WHEN report = 'search_term' THEN ad_group.name END AS ad_group_name,
                   CASE WHEN report = 'search_term' THEN search_term_view.search_term ELSE conversion_action.name END AS segment
            FROM ad_segment_rows)
      WHERE date IS NOT NULL AND coalesce(trim(campaign_id), '') <> '' AND coalesce(trim(segment), '') <> ''
        AND (report = 'conversion_action' OR coalesce(trim(ad_group_id), '') <> '')
        AND (metrics.impressions IS NULL OR TRY_CAST(metrics.impressions AS BIGINT) IS NOT NULL)
        AND (metrics.clicks IS NULL OR TRY_CAST(metrics.clicks AS BIGINT) IS NOT NULL)
        AND (metrics.cost_micros IS NULL OR TRY_CAST(metrics.cost_micros AS BIGINT) IS NOT NULL))
WHERE rn = 1
