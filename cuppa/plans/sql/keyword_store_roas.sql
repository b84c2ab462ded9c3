, asked AS (
    SELECT id, business_date, total_price,
           url_decode(replace(regexp_extract(landing_site, '[?&]gclid=([^&#]*)', 1), '+', ' ')) AS gclid FROM order_totals),
credited AS (
    SELECT a.id, a.total_price, k.campaign_id, k.ad_group_id, k.keyword_text AS keyword
    FROM asked a JOIN ad_clicks k ON a.gclid = k.gclid AND a.gclid <> ''
     AND date_diff('day', CAST(try_strptime(k.click_date, '%Y-%m-%d') AS DATE), a.business_date) BETWEEN 0 AND 30
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY k.fetched_at DESC, k.click_date DESC, k.campaign_id DESC,
                               k.ad_group_id DESC, k.keyword_text DESC NULLS LAST) = 1)
SELECT campaign_id, ad_group_id, keyword, CAST(coalesce(sum(cost), 0) AS DECIMAL(18,2)) AS cost,
       CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(store_orders) AS BIGINT) AS store_orders,
       CAST(coalesce(sum(total_price), 0) AS DECIMAL(18,2)) AS store_revenue,
       CASE WHEN coalesce(sum(cost), 0) <> 0 THEN CAST(coalesce(sum(total_price), 0) AS DOUBLE) / CAST(sum(cost) AS DOUBLE) END AS store_roas
FROM (SELECT campaign_id, ad_group_id, keyword, cost, clicks, 0 AS store_orders, NULL AS total_price FROM ads_keyword
      UNION ALL SELECT campaign_id, ad_group_id, keyword, NULL, 0, 1, total_price FROM credited)
GROUP BY 1, 2, 3
