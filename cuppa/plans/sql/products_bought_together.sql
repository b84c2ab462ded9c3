, items AS (SELECT DISTINCT id, product_id FROM sale_lines WHERE product_id IS NOT NULL),
popular AS (SELECT product_id, count(*) AS orders FROM items GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(pa.orders) AS orders_a, any_value(pb.orders) AS orders_b,
       count(*) * CAST((SELECT count(DISTINCT id) FROM items) AS DOUBLE)
           / (CAST(any_value(pa.orders) AS DOUBLE) * any_value(pb.orders)) AS lift
FROM items a JOIN items b ON a.id = b.id AND a.product_id < b.product_id
JOIN popular pa ON pa.product_id = a.product_id JOIN popular pb ON pb.product_id = b.product_id
GROUP BY 1, 2
