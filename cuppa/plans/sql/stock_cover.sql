, day AS (SELECT max(business_date) AS as_of FROM order_totals),
stock AS (
    SELECT v.id AS variant_id, max(title) AS product_title, CAST(sum(v.inventory_quantity) AS BIGINT) AS inventory
    FROM (SELECT title, unnest(variants) AS v FROM shop_products WHERE fetched_at = (SELECT max(fetched_at) FROM shop_products))
    WHERE v.id IS NOT NULL GROUP BY 1),
sold AS (
    SELECT li.variant_id AS variant_id, CAST(sum(li.quantity) AS BIGINT) AS units
    FROM (SELECT business_date, unnest(line_items) AS li FROM order_totals), day
    WHERE business_date BETWEEN as_of - 29 AND as_of GROUP BY 1)
SELECT stock.variant_id, product_title, inventory, coalesce(units, 0) AS units_sold,
       CASE WHEN inventory <= 0 THEN 0.0 WHEN units > 0 THEN inventory / (units / CAST(30 AS DOUBLE)) END AS days_left
FROM stock LEFT JOIN sold ON stock.variant_id = sold.variant_id
