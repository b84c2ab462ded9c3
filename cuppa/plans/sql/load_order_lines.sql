SELECT o.id, CAST(l.pos AS INTEGER) AS line_number, o.order_number, TRY_CAST(o.created_at AS TIMESTAMPTZ) AS created_at,
       CAST(timezone('Asia/Tokyo', TRY_CAST(o.created_at AS TIMESTAMPTZ)) AS DATE) AS business_date,
       TRY_CAST(o.total_price AS DECIMAL(18,2)) AS total_price, TRY_CAST(o.subtotal_price AS DECIMAL(18,2)) AS subtotal_price,
       TRY_CAST(o.total_tax AS DECIMAL(18,2)) AS total_tax, o.currency, o.financial_status, o.fulfillment_status,
       o.customer.id AS customer_id, o.customer.email AS customer_email, o.customer.first_name AS customer_first_name,
       o.customer.last_name AS customer_last_name, o.shipping_address.country AS shipping_address_country,
       o.billing_address.country AS billing_address_country,
       l.li.product_id AS product_id, l.li.variant_id AS variant_id, l.li.title AS product_title,
       l.li.variant_title AS variant_title, l.li.quantity AS quantity, TRY_CAST(l.li.price AS DECIMAL(18,2)) AS price,
       TRY_CAST(l.li.total_discount AS DECIMAL(18,2)) AS total_discount, o.landing_site, o.fetched_at
FROM orders_cur o
LEFT JOIN (SELECT id, unnest(line_items) AS li, generate_subscripts(line_items, 1) AS pos FROM orders_cur) l
  ON o.id = l.id
