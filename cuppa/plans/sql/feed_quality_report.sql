, shop_orders_v AS (SELECT id, fetched_at FROM shop_orders GROUP BY ALL),
shop_products_v AS (SELECT id, fetched_at FROM shop_products GROUP BY ALL),
pos_payments_v AS (SELECT id, fetched_at FROM pos_payments GROUP BY ALL),
web_reports_v AS (SELECT property_id, report_kind, start_date, end_date, row_offset, fetched_at FROM web_reports GROUP BY ALL),
ad_clicks_v AS (SELECT gclid, fetched_at FROM ad_clicks GROUP BY ALL),
shop_refunds_v AS (SELECT id, fetched_at FROM shop_refunds GROUP BY ALL)
SELECT 'shop_orders' AS feed, count(*) AS row_count, count(*) - (SELECT count(*) FROM shop_orders_v) AS repeats,
       (SELECT count(*) FROM shop_orders_v) - (SELECT count(*) FROM (SELECT DISTINCT id FROM shop_orders)) AS superseded,
       (SELECT count(*) FROM (SELECT DISTINCT id FROM shop_orders)) AS records,
       min(fetched_at AT TIME ZONE 'UTC') AS first_fetch, max(fetched_at AT TIME ZONE 'UTC') AS last_fetch,
       date_diff('day', CAST(timezone('Asia/Tokyo', min(fetched_at)) AS DATE), CAST(timezone('Asia/Tokyo', max(fetched_at)) AS DATE))
           + 1 - count(DISTINCT CAST(timezone('Asia/Tokyo', fetched_at) AS DATE)) AS missing_days
FROM shop_orders
UNION ALL
SELECT 'shop_products' AS feed, count(*) AS row_count, count(*) - (SELECT count(*) FROM shop_products_v) AS repeats,
       (SELECT count(*) FROM shop_products_v) - (SELECT count(*) FROM (SELECT DISTINCT id FROM shop_products)) AS superseded,
       (SELECT count(*) FROM (SELECT DISTINCT id FROM shop_products)) AS records,
       min(fetched_at AT TIME ZONE 'UTC') AS first_fetch, max(fetched_at AT TIME ZONE 'UTC') AS last_fetch,
       date_diff('day', CAST(timezone('Asia/Tokyo', min(fetched_at)) AS DATE), CAST(timezone('Asia/Tokyo', max(fetched_at)) AS DATE))
           + 1 - count(DISTINCT CAST(timezone('Asia/Tokyo', fetched_at) AS DATE)) AS missing_days
FROM shop_products
UNION ALL
SELECT 'pos_payments' AS feed, count(*) AS row_count, count(*) - (SELECT count(*) FROM pos_payments_v) AS repeats,
       (SELECT count(*) FROM pos_payments_v) - (SELECT count(*) FROM (SELECT DISTINCT id FROM pos_payments)) AS superseded,
       (SELECT count(*) FROM (SELECT DISTINCT id FROM pos_payments)) AS records,
       min(fetched_at AT TIME ZONE 'UTC') AS first_fetch, max(fetched_at AT TIME ZONE 'UTC') AS last_fetch,
       date_diff('day', CAST(timezone('Asia/Tokyo', min(fetched_at)) AS DATE), CAST(timezone('Asia/Tokyo', max(fetched_at)) AS DATE))
           + 1 - count(DISTINCT CAST(timezone('Asia/Tokyo', fetched_at) AS DATE)) AS missing_days
FROM pos_payments
UNION ALL
SELECT 'web_reports' AS feed, count(*) AS row_count, count(*) - (SELECT count(*) FROM web_reports_v) AS repeats,
       (SELECT count(*) FROM web_reports_v) - (SELECT count(*) FROM (SELECT DISTINCT property_id, report_kind, start_date, end_date, row_offset FROM web_reports)) AS superseded,
       (SELECT count(*) FROM (SELECT DISTINCT property_id, report_kind, start_date, end_date, row_offset FROM web_reports)) AS records,
       min(fetched_at AT TIME ZONE 'UTC') AS first_fetch, max(fetched_at AT TIME ZONE 'UTC') AS last_fetch,
       date_diff('day', CAST(timezone('Asia/Tokyo', min(fetched_at)) AS DATE), CAST(timezone('Asia/Tokyo', max(fetched_at)) AS DATE))
           + 1 - count(DISTINCT CAST(timezone('Asia/Tokyo', fetched_at) AS DATE)) AS missing_days
FROM web_reports
UNION ALL
SELECT 'ad_clicks' AS feed, count(*) AS row_count, count(*) - (SELECT count(*) FROM ad_clicks_v) AS repeats,
       (SELECT count(*) FROM ad_clicks_v) - (SELECT count(*) FROM (SELECT DISTINCT gclid FROM ad_clicks)) AS superseded,
       (SELECT count(*) FROM (SELECT DISTINCT gclid FROM ad_clicks)) AS records,
       min(fetched_at AT TIME ZONE 'UTC') AS first_fetch, max(fetched_at AT TIME ZONE 'UTC') AS last_fetch,
       date_diff('day', CAST(timezone('Asia/Tokyo', min(fetched_at)) AS DATE), CAST(timezone('Asia/Tokyo', max(fetched_at)) AS DATE))
           + 1 - count(DISTINCT CAST(timezone('Asia/Tokyo', fetched_at) AS DATE)) AS missing_days
FROM ad_clicks
UNION ALL
SELECT 'shop_refunds' AS feed, count(*) AS row_count, count(*) - (SELECT count(*) FROM shop_refunds_v) AS repeats,
       (SELECT count(*) FROM shop_refunds_v) - (SELECT count(*) FROM (SELECT DISTINCT id FROM shop_refunds)) AS superseded,
       (SELECT count(*) FROM (SELECT DISTINCT id FROM shop_refunds)) AS records,
       min(fetched_at AT TIME ZONE 'UTC') AS first_fetch, max(fetched_at AT TIME ZONE 'UTC') AS last_fetch,
       date_diff('day', CAST(timezone('Asia/Tokyo', min(fetched_at)) AS DATE), CAST(timezone('Asia/Tokyo', max(fetched_at)) AS DATE))
           + 1 - count(DISTINCT CAST(timezone('Asia/Tokyo', fetched_at) AS DATE)) AS missing_days
FROM shop_refunds
