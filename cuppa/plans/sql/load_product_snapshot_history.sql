SELECT id, fetched_at, any_value(title) AS title, any_value(status) AS status,
       CAST(coalesce(len(any_value(variants)), 0) AS INTEGER) AS variant_count,
       list_min(list_transform(any_value(variants), lambda v: TRY_CAST(v.price AS DECIMAL(18,2)))) AS min_variant_price,
       list_max(list_transform(any_value(variants), lambda v: TRY_CAST(v.price AS DECIMAL(18,2)))) AS max_variant_price,
       CAST(list_sum(list_transform(any_value(variants), lambda v: v.inventory_quantity)) AS BIGINT) AS total_inventory,
       fetched_at = (SELECT max(fetched_at) FROM shop_products) AS is_newest
FROM shop_products GROUP BY id, fetched_at
