SELECT dataset, row_count, first_date, last_date, CAST(last_date - first_date + 1 AS INTEGER) AS span_days FROM (
  SELECT 'order_lines' AS dataset, (SELECT count(*) FROM orders_cur o LEFT JOIN (SELECT id, unnest(line_items) FROM orders_cur) l ON o.id = l.id) AS row_count,
         min(business_date) AS first_date, max(business_date) AS last_date FROM order_totals
  UNION ALL SELECT 'product_variants',
         (SELECT count(*) FROM shop_products p LEFT JOIN (SELECT id, fetched_at, unnest(variants) FROM shop_products) v
            ON p.id = v.id AND p.fetched_at = v.fetched_at WHERE p.fetched_at = (SELECT max(fetched_at) FROM shop_products)),
         NULL, NULL
  UNION ALL SELECT 'payments', count(*), min(business_date), max(business_date) FROM payment_amounts
  UNION ALL SELECT 'web_source', count(*), min(date), max(date) FROM web_source
  UNION ALL SELECT 'web_page', count(*), min(date), max(date) FROM web_page
  UNION ALL SELECT 'web_search', count(*), min(date), max(date) FROM web_search
  UNION ALL SELECT 'web_campaign', count(*), min(date), max(date) FROM web_campaign
  UNION ALL SELECT 'ads_campaign', count(*), min(date), max(date) FROM ads_campaign
  UNION ALL SELECT 'ads_ad_group', count(*), min(date), max(date) FROM ads_ad_group
  UNION ALL SELECT 'ads_keyword', count(*), min(date), max(date) FROM ads_keyword)
