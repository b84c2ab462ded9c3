-- Typed views over the raw feeds, for DuckDB. Each query file is appended to
-- "WITH" + these definitions, so it can use any of them by name.
orders_cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM shop_orders)
    WHERE rn = 1
),
order_totals AS (
    SELECT id, TRY_CAST(created_at AS TIMESTAMPTZ) AS created_at,
           CAST(timezone('Asia/Tokyo', TRY_CAST(created_at AS TIMESTAMPTZ)) AS DATE) AS business_date,
           TRY_CAST(total_price AS DECIMAL(18,2)) AS total_price, landing_site, line_items
    FROM orders_cur
),
sale_lines AS (
    SELECT id, business_date, li.product_id AS product_id, li.title AS product_title,
           li.quantity AS quantity, TRY_CAST(li.price AS DECIMAL(18,2)) AS price
    FROM (SELECT id, business_date, unnest(line_items) AS li FROM order_totals)
),
payments_cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM pos_payments)
    WHERE rn = 1
),
payment_amounts AS (
    SELECT id, CAST(timezone('Asia/Tokyo', TRY_CAST(created_at AS TIMESTAMPTZ)) AS DATE) AS business_date,
           amount_money.amount AS amount_money_amount, amount_money.currency AS amount_money_currency,
           status, source_type AS payment_method, card_details.card.card_brand AS card_brand,
           refunded_money.amount AS refunded_money_amount
    FROM payments_cur
),
web_latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT w.*, row_number() OVER (PARTITION BY w.id) AS rn
        FROM web_reports w
        JOIN (SELECT property_id, report_kind, start_date, end_date, max(fetched_at) AS mf
              FROM web_reports GROUP BY ALL) m
          ON w.property_id = m.property_id AND w.report_kind = m.report_kind
         AND w.start_date = m.start_date AND w.end_date = m.end_date AND w.fetched_at = m.mf)
    WHERE rn = 1
),
web_rows AS (
    SELECT property_id, report_kind, start_date,
           list_transform(dimension_headers, lambda h: h.name) AS dn,
           list_transform(metric_headers, lambda h: h.name) AS mn, unnest(rows) AS r
    FROM web_latest
),
web_vals AS (
    SELECT property_id, report_kind, start_date,
           coalesce(CAST(try_strptime(r.dimension_values[list_position(dn, 'date')].value, '%Y%m%d') AS DATE),
                    CAST(try_strptime(r.dimension_values[list_position(dn, 'date')].value, '%Y-%m-%d') AS DATE),
                    CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE)) AS date,
           r.dimension_values[list_position(dn, 'sessionSource')].value AS source,
           r.dimension_values[list_position(dn, 'pagePath')].value AS page_path,
           r.dimension_values[list_position(dn, 'searchTerm')].value AS search_term,
           r.dimension_values[list_position(dn, 'sessionCampaignName')].value AS campaign_name,
           r.dimension_values[list_position(dn, 'sessionMedium')].value AS medium,
           coalesce(TRY_CAST(r.metric_values[list_position(mn, 'sessions')].value AS BIGINT), 0) AS sessions,
           coalesce(TRY_CAST(r.metric_values[list_position(mn, 'totalRevenue')].value AS DECIMAL(18,2)), 0) AS total_revenue,
           TRY_CAST(r.metric_values[list_position(mn, 'averageSessionDuration')].value AS DOUBLE) AS duration,
           TRY_CAST(r.metric_values[list_position(mn, 'bounceRate')].value AS DOUBLE) * 100 AS bounce,
           coalesce(TRY_CAST(r.metric_values[list_position(mn, 'engagedSessions')].value AS BIGINT), 0) AS engaged_sessions,
           coalesce(TRY_CAST(r.metric_values[list_position(mn, 'itemViews')].value AS BIGINT), 0) AS pdp_views,
           coalesce(TRY_CAST(r.metric_values[list_position(mn, 'addToCarts')].value AS BIGINT), 0) AS add_to_cart,
           coalesce(TRY_CAST(r.metric_values[list_position(mn, 'ecommercePurchases')].value AS BIGINT), 0) AS purchases,
           coalesce(TRY_CAST(r.metric_values[list_position(mn, 'purchaseRevenue')].value AS DECIMAL(18,2)), 0) AS bridge_revenue
    FROM web_rows
),
web_source AS (
    SELECT property_id, date, source, CAST(sum(sessions) AS BIGINT) AS sessions,
           CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue
    FROM web_vals WHERE report_kind = 'source' GROUP BY ALL
),
web_search AS (
    SELECT property_id, date, CASE WHEN coalesce(search_term, '') = '' THEN '(not set)' ELSE search_term END AS search_term,
           CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue
    FROM web_vals WHERE report_kind = 'search' GROUP BY ALL
),
web_page AS (
    SELECT property_id, date, pp AS page_path, CAST(sum(sessions) AS BIGINT) AS sessions,
           CASE WHEN sum(CASE WHEN duration IS NOT NULL THEN sessions END) > 0
                THEN sum(duration * sessions) / sum(CASE WHEN duration IS NOT NULL THEN sessions END)
                ELSE avg(duration) END AS average_session_duration,
           CASE WHEN sum(CASE WHEN bounce IS NOT NULL THEN sessions END) > 0
                THEN sum(bounce * sessions) / sum(CASE WHEN bounce IS NOT NULL THEN sessions END)
                ELSE avg(bounce) END AS bounce_rate
    FROM (SELECT *, CASE WHEN coalesce(page_path, '') = '' THEN '/' ELSE page_path END AS pp
          FROM web_vals WHERE report_kind = 'page') t
    GROUP BY property_id, date, pp
),
web_campaign AS (
    SELECT property_id, date, campaign_name, source, medium,
           CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(engaged_sessions) AS BIGINT) AS engaged_sessions,
           CAST(sum(pdp_views) AS BIGINT) AS pdp_views, CAST(sum(add_to_cart) AS BIGINT) AS add_to_cart,
           CAST(sum(purchases) AS BIGINT) AS purchases, CAST(sum(bridge_revenue) AS DECIMAL(18,2)) AS bridge_revenue
    FROM web_vals WHERE report_kind = 'campaign' GROUP BY ALL
),
ads_flat AS (
    SELECT level, segments.date AS date_text, campaign.id AS campaign_id, campaign.name AS campaign_name,
           CASE WHEN level <> 'campaign' THEN ad_group.id END AS ad_group_id,
           CASE WHEN level <> 'campaign' THEN ad_group.name END AS ad_group_name,
           CASE WHEN level = 'keyword' THEN ad_group_criterion.keyword.text END AS keyword,
           CASE WHEN level = 'keyword' THEN ad_group_criterion.keyword.match_type END AS match_type,
           metrics.impressions AS impressions_text, metrics.clicks AS clicks_text,
           metrics.cost_micros AS cost_micros_text, metrics.average_cpc AS average_cpc,
           metrics.conversions AS conversions_raw, metrics.conversions_value AS value_raw, fetched_at,
           CASE WHEN coalesce(trim(campaign.id), '') = ''
                  OR (level IN ('ad_group', 'keyword') AND coalesce(trim(ad_group.id), '') = '')
                  OR (level = 'keyword' AND coalesce(trim(ad_group_criterion.keyword.text), '') = '')
                THEN 'missing_key'
                WHEN try_strptime(segments.date, '%Y-%m-%d') IS NULL THEN 'bad_date'
                WHEN (metrics.impressions IS NOT NULL AND TRY_CAST(metrics.impressions AS BIGINT) IS NULL)
                  OR (metrics.clicks IS NOT NULL AND TRY_CAST(metrics.clicks AS BIGINT) IS NULL)
                  OR (metrics.cost_micros IS NOT NULL AND TRY_CAST(metrics.cost_micros AS BIGINT) IS NULL)
                THEN 'bad_measure' END AS reason
    FROM ad_report_rows WHERE level IN ('campaign', 'ad_group', 'keyword')
),
ads_valid AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, CAST(strptime(date_text, '%Y-%m-%d') AS DATE) AS date,
               row_number() OVER (PARTITION BY level, date_text, campaign_id, ad_group_id, keyword, match_type
                                  ORDER BY fetched_at DESC, campaign_name DESC, ad_group_name DESC,
                                           impressions_text DESC, clicks_text DESC, cost_micros_text DESC) AS rn
        FROM ads_flat WHERE reason IS NULL)
    WHERE rn = 1
),
ads_typed AS (
    SELECT level, date, campaign_id, trim(campaign_name) AS campaign_name, ad_group_id,
           trim(ad_group_name) AS ad_group_name, keyword, match_type,
           greatest(coalesce(TRY_CAST(impressions_text AS BIGINT), 0), 0) AS impressions,
           greatest(coalesce(TRY_CAST(clicks_text AS BIGINT), 0), 0) AS clicks,
           greatest(coalesce(TRY_CAST(cost_micros_text AS BIGINT), 0), 0) AS cost_micros,
           average_cpc, greatest(coalesce(conversions_raw, 0), 0) AS conv, greatest(coalesce(value_raw, 0), 0) AS val
    FROM ads_valid
),
ads_all AS (
    SELECT level, date, campaign_id, campaign_name, ad_group_id, ad_group_name, keyword, match_type,
           impressions, clicks,
           round_even(CASE WHEN impressions > 0 THEN clicks / impressions ELSE 0 END * 10000, 0) / 10000 AS ctr,
           cost_micros, CAST(round_even(CAST(cost_micros AS DECIMAL(38, 6)) / 1000000, 2) AS DECIMAL(18,2)) AS cost,
           average_cpc / 1e6 AS avg_cpc,
           CAST(round_even(conv * 10000, 0) / 10000 AS DECIMAL(18,4)) AS conversions,
           CAST(round_even(val * 100, 0) / 100 AS DECIMAL(18,2)) AS conversion_value,
           round_even(CASE WHEN clicks > 0 THEN cost_micros / 1e6 / clicks ELSE 0 END * 100, 0) / 100 AS cpc,
           round_even(CASE WHEN conv > 0 THEN cost_micros / 1e6 / conv ELSE 0 END * 100, 0) / 100 AS cpa,
           round_even(CASE WHEN cost_micros > 0 THEN val / (cost_micros / 1e6) ELSE 0 END * 100, 0) / 100 AS roas
    FROM ads_typed
),
ads_campaign AS (SELECT * EXCLUDE (level, ad_group_id, ad_group_name, keyword, match_type) FROM ads_all WHERE level = 'campaign'),
ads_ad_group AS (SELECT * EXCLUDE (level, keyword, match_type) FROM ads_all WHERE level = 'ad_group'),
ads_keyword AS (SELECT * EXCLUDE (level) FROM ads_all WHERE level = 'keyword'),
daily_sales_v AS (
    SELECT business_date AS date, CAST(sum(total_price) AS DECIMAL(18,2)) AS revenue, count(*) AS orders
    FROM order_totals WHERE business_date IS NOT NULL GROUP BY 1
),
daily_payments_v AS (
    SELECT business_date AS date, CAST(sum(amount_money_amount) AS BIGINT) AS amount, count(*) AS payments
    FROM payment_amounts WHERE business_date IS NOT NULL GROUP BY 1
),
source_revenue_v AS (
    SELECT source, CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(total_revenue) AS DECIMAL(18,2)) AS revenue,
           CASE WHEN sum(sessions) = 0 THEN NULL
                ELSE round_even(CAST(sum(total_revenue) AS DOUBLE) / sum(sessions) * 100, 0) / 100 END AS rps
    FROM web_source GROUP BY source
),
campaign_summary_v AS (
    SELECT trim(campaign_name) AS campaign_name, CAST(sum(cost) AS DECIMAL(18,2)) AS cost,
           CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(impressions) AS BIGINT) AS impressions,
           CAST(sum(conversions) AS DECIMAL(18,4)) AS conversions,
           CAST(sum(conversion_value) AS DECIMAL(18,2)) AS conversion_value
    FROM ads_campaign GROUP BY 1
),
campaign_lookup_v AS (
    SELECT code, min(name) AS name FROM (
        SELECT lower(trim(alias)) AS code, trim(campaign_name) AS name FROM campaign_aliases
        UNION ALL
        SELECT DISTINCT lower(trim(campaign_name)), trim(campaign_name) FROM ads_campaign)
    WHERE code IS NOT NULL GROUP BY 1
),
campaign_names_v AS (
    SELECT campaign_id, name FROM (
        SELECT campaign_id, trim(campaign_name) AS name,
               row_number() OVER (PARTITION BY campaign_id ORDER BY date DESC, trim(campaign_name) DESC) AS rn
        FROM ads_campaign)
    WHERE rn = 1
),
attributed_v AS (
    SELECT id, date, total_price, coalesce(utm_name, click_name, '(unattributed)') AS campaign_name FROM (
        SELECT u.id, u.date, u.total_price, u.utm_name, c.name AS click_name,
               row_number() OVER (PARTITION BY u.id ORDER BY c.click_date DESC NULLS LAST, c.name) AS rn
        FROM (SELECT o.*, lk.name AS utm_name
              FROM (SELECT id, business_date AS date, total_price,
                           CASE WHEN regexp_matches(landing_site, '[?&]utm_source=')
                                THEN lower(url_decode(replace(regexp_extract(landing_site, '[?&]utm_source=([^&#]*)', 1), '+', ' '))) END AS src,
                           CASE WHEN regexp_matches(landing_site, '[?&]utm_medium=')
                                THEN lower(url_decode(replace(regexp_extract(landing_site, '[?&]utm_medium=([^&#]*)', 1), '+', ' '))) END AS med,
                           CASE WHEN regexp_matches(landing_site, '[?&]utm_campaign=')
                                THEN lower(trim(url_decode(replace(regexp_extract(landing_site, '[?&]utm_campaign=([^&#]*)', 1), '+', ' ')))) END AS code,
                           CASE WHEN regexp_matches(landing_site, '[?&]gclid=')
                                THEN url_decode(replace(regexp_extract(landing_site, '[?&]gclid=([^&#]*)', 1), '+', ' ')) END AS gclid
                    FROM order_totals) o
              LEFT JOIN campaign_lookup_v lk ON o.src = 'google' AND o.med = 'cpc' AND o.code = lk.code) u
        LEFT JOIN (SELECT k.gclid, CAST(try_strptime(k.click_date, '%Y-%m-%d') AS DATE) AS click_date, n.name
                   FROM ad_clicks k JOIN campaign_names_v n ON k.campaign_id = n.campaign_id) c
          ON u.utm_name IS NULL AND u.gclid = c.gclid AND c.click_date BETWEEN u.date - 30 AND u.date)
    WHERE rn = 1
),
store_sales_v AS (
    SELECT date, campaign_name, count(*) AS store_orders, CAST(coalesce(sum(total_price), 0) AS DECIMAL(18,2)) AS store_revenue
    FROM attributed_v GROUP BY 1, 2
),
rollup_v AS (
    SELECT l.date, l.campaign_id, l.campaign_name, l.cost, l.clicks, l.impressions, l.conversions, l.conversion_value,
           CAST(coalesce(b.sessions, 0) AS BIGINT) AS sessions, CAST(coalesce(b.purchases, 0) AS BIGINT) AS purchases,
           CAST(coalesce(b.bridge_revenue, 0) AS DECIMAL(18,2)) AS bridge_revenue,
           CAST(coalesce(s.store_orders, 0) AS BIGINT) AS store_orders,
           CAST(coalesce(s.store_revenue, 0) AS DECIMAL(18,2)) AS store_revenue,
           round_even(CASE WHEN l.clicks > 0 THEN CAST(l.cost AS DOUBLE) / l.clicks ELSE 0 END * 100, 0) / 100 AS cpc,
           round_even(CASE WHEN l.conversions > 0 THEN CAST(l.cost AS DOUBLE) / CAST(l.conversions AS DOUBLE) ELSE 0 END * 100, 0) / 100 AS cpa,
           round_even(CASE WHEN l.cost > 0 THEN CAST(coalesce(s.store_revenue, 0) AS DOUBLE) / CAST(l.cost AS DOUBLE) ELSE 0 END * 100, 0) / 100 AS roas
    FROM (SELECT date, campaign_id, campaign_name, CAST(sum(cost) AS DECIMAL(18,2)) AS cost, CAST(sum(clicks) AS BIGINT) AS clicks,
                 CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(conversions) AS DECIMAL(18,4)) AS conversions,
                 CAST(sum(conversion_value) AS DECIMAL(18,2)) AS conversion_value
          FROM ads_campaign GROUP BY ALL) l
    LEFT JOIN (SELECT date, coalesce(lk.name, w.campaign_name) AS campaign_name, sum(sessions) AS sessions,
                      sum(purchases) AS purchases, sum(bridge_revenue) AS bridge_revenue
               FROM web_campaign w LEFT JOIN campaign_lookup_v lk ON lower(trim(w.campaign_name)) = lk.code
               WHERE w.source = 'google' AND w.medium = 'cpc' GROUP BY 1, 2) b
      ON l.date = b.date AND l.campaign_name = b.campaign_name
    LEFT JOIN store_sales_v s ON l.date = s.date AND l.campaign_name = s.campaign_name
),
engagement_v AS (
    SELECT source, sessions, mean_duration, mean_bounce,
           coalesce(0.4 * sessions / nullif(max(sessions) OVER (), 0)
                    + 0.4 * mean_duration / nullif(max(mean_duration) OVER (), 0)
                    + 0.2 * (100 - mean_bounce) / nullif(100 - min(mean_bounce) OVER (), 0), 0) AS score
    FROM (
        SELECT s.source, CAST(s.sessions AS BIGINT) AS sessions, m.mean_duration, m.mean_bounce
        FROM (SELECT source, sum(sessions) AS sessions FROM web_source GROUP BY 1) s
        LEFT JOIN (
            SELECT src.source, avg(pg.d) AS mean_duration, avg(pg.b) AS mean_bounce
            FROM (SELECT date, source FROM web_source GROUP BY ALL) src
            LEFT JOIN (SELECT date, page_path, avg(average_session_duration) AS d, avg(bounce_rate) AS b
                       FROM web_page GROUP BY ALL) pg ON src.date = pg.date
            LEFT JOIN (SELECT date, search_term FROM web_search GROUP BY ALL) sr ON src.date = sr.date
            GROUP BY 1) m
          ON s.source IS NOT DISTINCT FROM m.source)
)
