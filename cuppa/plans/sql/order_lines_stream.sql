SELECT o.id, CAST(l.pos AS INTEGER) AS line_number,
       CAST(timezone('Asia/Tokyo', TRY_CAST(o.created_at AS TIMESTAMPTZ)) AS DATE) AS business_date, o.financial_status,
       TRY_CAST(o.total_price AS DECIMAL(18,2)) AS total_price, l.li.product_id AS product_id, l.li.variant_id AS variant_id,
       l.li.quantity AS quantity, TRY_CAST(l.li.price AS DECIMAL(18,2)) AS price, o.fetched_at
FROM orders_cur o
LEFT JOIN (SELECT id, unnest(line_items) AS li, generate_subscripts(line_items, 1) AS pos FROM orders_cur) l ON o.id = l.id
