SELECT id, fetched_at, lag(fetched_at) OVER w AS previous_fetched_at, title, status,
       lag(status) OVER w AS previous_status,
       min_variant_price, lag(min_variant_price) OVER w AS previous_min_variant_price,
       CAST(min_variant_price - lag(min_variant_price) OVER w AS DECIMAL(18,2)) AS min_price_change,
       max_variant_price, lag(max_variant_price) OVER w AS previous_max_variant_price,
       CAST(max_variant_price - lag(max_variant_price) OVER w AS DECIMAL(18,2)) AS max_price_change,
       total_inventory, lag(total_inventory) OVER w AS previous_inventory,
       total_inventory - lag(total_inventory) OVER w AS inventory_change,
       variant_count, lag(variant_count) OVER w AS previous_variant_count
FROM (SELECT id, fetched_at, any_value(title) AS title, any_value(status) AS status,
             CAST(coalesce(len(any_value(variants)), 0) AS INTEGER) AS variant_count,
             list_min(list_transform(any_value(variants), lambda v: TRY_CAST(v.price AS DECIMAL(18,2)))) AS min_variant_price,
             list_max(list_transform(any_value(variants), lambda v: TRY_CAST(v.price AS DECIMAL(18,2)))) AS max_variant_price,
             CAST(list_sum(list_transform(any_value(variants), lambda v: v.inventory_quantity)) AS BIGINT) AS total_inventory
      FROM shop_products GROUP BY id, fetched_at)
WINDOW w AS (PARTITION BY id ORDER BY fetched_at)
